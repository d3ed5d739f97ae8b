from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landfall.llm import jobs, token_stream


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """The sample document texts, keyed and sorted by ``doc_id``."""
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(byte_tokenizer):
    tokenizer = Tokenizer.from_file(str(byte_tokenizer))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_ranges(monkeypatch):
    """Lower the size limits so that a small corpus splits into several ranges, each with several segments."""
    monkeypatch.setattr(token_stream, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(token_stream, "SEGMENT_TOKENS", 3000)
