"""Operators that turn an ingested corpus into training data: filtering, deduplication, search, tokenization and layout.

Document rows have an integer ``doc_id`` and a ``text``. Embedding rows have an integer ``vec_id`` and an
``embedding``. Each operator documents how it handles nulls, ties and duplicate rows, and returns an empty result for
empty input. Nothing else in the library imports this package.
"""
