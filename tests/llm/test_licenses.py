from __future__ import annotations

import random
import re
import textwrap
from hashlib import sha256
from itertools import combinations

import pytest

from landfall.llm import jobs, licenses
from landfall.llm.license_catalog import (
    END_OF_TERMS,
    NO_LICENSE,
    CLAUSE_VARIANTS,
    LICENSE_TEXTS_DIR,
    load_known_licenses,
    read_licenses,
)
from landfall.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_final_plan,
    sort_rows,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": NO_LICENSE,
    "Released under the MIT License.": "MIT",
}


def reformat_as_comment(text: str) -> str:
    """Format a license as a block comment with different layout and spelling and a fictional copyright holder."""
    paragraphs = [
        " ".join(paragraph.split())
        for paragraph in text.split("\n\n")[1:]
        if not paragraph.startswith("Copyright")
    ]
    text = "\n".join(
        textwrap.fill(re.sub(r"^\d\.", "(a)", paragraph), 200, break_on_hyphens=False)
        for paragraph in paragraphs
    )
    for old, new in {
        "icense": "icence",
        '"': "”",
        " and ": " & ",
        "HOLDER": "OWNER",
        "http:": "https:",
    }.items():
        text = text.replace(old, new)
    lines = [
        "© 2019-2024 Example Org",
        "All rights reserved.",
        *text.upper().split("\n"),
    ]
    return "/*\r\n" + "".join(f" * {line}\r\n" for line in lines) + " */"


def test_detects_sample_notices_without_python_udfs(spark, corpus_dir, corpus):
    result_df = jobs.document_licenses(spark, corpus_dir)
    expected = [
        (
            doc_id,
            [
                name
                for notice, name in SAMPLE_NOTICES.items()
                if notice in text.split("\n")
            ],
        )
        for doc_id, text in corpus.items()
    ]
    assert any(names for _, names in expected)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(expected)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_whole_text_match_ignores_formatting_but_not_added_words(spark):
    cases = []
    for path in LICENSE_TEXTS_DIR.glob("*.txt"):
        text = path.read_text(encoding="utf-8")
        cases += [
            (text, path.stem),
            (reformat_as_comment(text), path.stem),
            (f"{text.rstrip()} Except on Sundays.", None),
        ]
    result_df = scan_licenses(
        table(spark, ((doc_id, text) for doc_id, (text, _) in enumerate(cases)))
    )
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_license") == sort_rows(
        enumerate(name for _, name in cases)
    )


def test_allows_copyright_holder_names_in_clauses(spark):
    bsd, mit = (
        (LICENSE_TEXTS_DIR / f"{name}.txt").read_text(encoding="utf-8")
        for name in ("BSD-3-Clause", "MIT")
    )
    # The copyright holders are fictional.
    bsd_with_holder = bsd.replace(
        "the copyright holder nor the names of its",
        "Exämple\n   Works, Inc. nor the\nnames of any",
    )
    bsd_with_holder = re.sub(
        r"THE COPYRIGHT HOLDERS? (AND|OR) CONTRIBUTORS",
        "THE EXAMPLE\nTRUSTEES",
        bsd_with_holder,
    )
    cases = [
        (bsd_with_holder, "BSD-3-Clause"),
        (reformat_as_comment(bsd_with_holder), "BSD-3-Clause"),
        *(
            (bsd.replace(*variant), "BSD-3-Clause")
            for variant in CLAUSE_VARIANTS.items()
        ),
        (mit.replace("MIT License", "The MIT License (MIT)"), "MIT"),
        (bsd_with_holder.replace("may be used", "must be used"), None),
        (
            bsd.replace(
                "the copyright holder nor",
                "word " * (licenses.MAX_NAME_WORDS + 1) + "nor",
            ),
            None,
        ),
        ("in no event shall " * 50_000 + "liable", None),
    ]
    result_df = scan_licenses(table(spark, enumerate(text for text, _ in cases)))
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_license") == sort_rows(
        enumerate(name for _, name in cases)
    )


def test_license_directory_extends_catalog(spark, tmp_path):
    # These licenses are fictional.
    terms = "Long License\n\n1. Share it with anyone.\n\n2. Say who made it.\n\n"
    full_text = f"{terms}{END_OF_TERMS}\n\nHow to apply these terms."
    (tmp_path / "Long-2.0+.txt").write_text(full_text)
    (tmp_path / "Short 1.0").write_text("Do as you please.")
    cases = [(text, "Long-2.0+") for text in (full_text, terms, terms + END_OF_TERMS)]
    cases += [
        ("DO AS YOU PLEASE", "Short 1.0"),
        ("Released under the MIT License.", "MIT"),
        (terms[:-12], None),
    ]
    catalog_df = load_known_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    result_df = scan_licenses(
        table(spark, enumerate(text for text, _ in cases)), catalog_df
    )
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_license") == sort_rows(
        enumerate(name for _, name in cases)
    )


def test_matches_lines_and_paragraphs_when_catalog_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    # These licenses are fictional.
    catalog_rows = [
        ("B", "Share freely."),
        ("A", "share FREELY"),
        ("C", "Keep it to yourself"),
        ("D", "..."),
        ("E", None),
    ]
    cases = [
        ("Share, freely!", "A", ["A"]),
        ("Intro\nshare freely\nmore\n\nKeep it\nto yourself.\n", None, ["A", "C"]),
        ("Do not share freely", None, []),
        *(
            (text, None, [])
            for text in [*EDGE_CASE_TEXTS, "line.\n" * 50_000, "-" * 200_000]
        ),
    ]
    docs_df = table(
        spark,
        [
            *enumerate(text for text, _, _ in cases),
            (0, "Share, freely!"),
            (None, "share freely"),
        ],
    )
    result_df = scan_licenses(
        with_conflicting_columns(docs_df),
        table(spark, catalog_rows, "license string, text string"),
    )
    expected = [
        *((doc_id, *case[1:]) for doc_id, case in enumerate(cases)),
        (None, "A", ["A"]),
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "whole_text_license", "licenses"
    ) == sort_rows(expected)
    assert (0, sha256(b"share freely").hexdigest()) in collect_sorted_rows(
        result_df, "doc_id", "canonical_sha256"
    )


def test_detects_multi_paragraph_license_embedded_in_file(spark):
    license_texts = {
        path.stem: path.read_text(encoding="utf-8")
        for path in LICENSE_TEXTS_DIR.glob("*.txt")
    }
    cases = [
        (f"#include <a.h>\n{reformat_as_comment(text)}\nint main() {{}}", [name])
        for name, text in license_texts.items()
    ]
    cases += [
        (
            f"{reformat_as_comment(license_texts['MIT'])}\n{reformat_as_comment(license_texts['ISC'])}",
            ["ISC", "MIT"],
        ),
        (
            f"code\n{license_texts['MIT'].replace('free of charge', 'for a fee')}\ncode",
            [],
        ),
        (f"code\n{license_texts['MIT'].rstrip()} Except on Sundays.\ncode", []),
        (f"code\n{license_texts['MIT'][:-200]}", []),
    ]
    result_df = scan_licenses(table(spark, enumerate(text for text, _ in cases)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(
        enumerate(names for _, names in cases)
    )


@pytest.mark.parametrize("broadcast_digests", [0, 1000])
def test_detects_licenses_in_any_contiguous_line_range(
    spark, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", broadcast_digests)
    rng = random.Random(1)

    def generate_words(min_words: int, max_words: int) -> list[str]:
        return rng.choices(["no", "né"], k=rng.randint(min_words, max_words))

    def find_expected_licenses(text: str) -> list[str]:
        lines = text.split("\n")
        candidates = {
            " ".join(" ".join(lines[start:stop]).split())
            for start, stop in combinations(range(len(lines) + 1), 2)
        }
        return sorted(candidates & license_texts)

    # These licenses are synthetic, and each uses its text as its name.
    license_texts = {
        " ".join(generate_words(licenses.PREFIX_WORDS, 8)) for _ in range(20)
    }
    texts = [
        "".join(
            word + rng.choice([" ", " ", "\n", "\n\n"])
            for word in generate_words(0, 30)
        )
        for _ in range(200)
    ]
    catalog_df = table(
        spark, zip(license_texts, license_texts), "license string, text string"
    )
    result_df = scan_licenses(table(spark, enumerate(texts)), catalog_df)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(
        enumerate(map(find_expected_licenses, texts))
    )


def test_empty_catalog_matches_no_licenses(spark):
    result_df = scan_licenses(
        table(spark, [(1, "All rights reserved.")]),
        table(spark, [], "license string, text string"),
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [(1, [])]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(scan_licenses(table(spark, []))) == []
