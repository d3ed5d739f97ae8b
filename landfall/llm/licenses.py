"""Finds licences by looking up the digests of canonical texts. Only built-in functions touch the rows.

The canonical form follows the SPDX matching guidelines. Case, punctuation, white space, comment marks, list numbering,
copyright lines, equivalent spellings and the holder's name within a clause make no difference. Any other word does, so
a changed licence is not taken for the original.

A document is looked up entire, and so is each of its paragraphs and lines, which finds a notice within other text.
Where a line opens like a known text, the run of whole lines that has that text's length is looked up too. That finds
a licence of several paragraphs at the top of a source file, however it is wrapped.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    inline_outer,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    nvl2,
    pmod,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from landfall.llm.license_catalog import load_known_licenses
from landfall.llm.stages import repartition_if_small
from landfall.operators.skew import skew_join
from landfall.workspace import checkpoint_and_measure

# Up to this many known digests, about 20 MB, are broadcast. More are joined by a shuffle of the digests alone.
MAX_BROADCAST_DIGESTS = 200_000
# The words that make the opening of a text.
PREFIX_WORDS = 4
# Openings are sifted by this many bits of their hash before any text is copied, which bounds the sieve of any catalog.
_PREFILTER_BITS = 16

# Word beginnings, each with the spelling that stands for it: the equivalent words of the SPDX matching guidelines.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalis": "capitaliz",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "maximis": "maximiz",
    "modelled": "modeled",
    "modelling": "modeling",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "owner": "holder",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "signalling": "signaling",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "unlicence": "unlicense",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The words before and after each place at which a licence leaves room for its holder's name.
NAME_DELIMITERS = [
    ("neither the name of", "nor the names of"),
    ("nor the names of", "contributors may be used"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
]
MAX_NAME_WORDS = 12

_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|(?<=\()c\)\h*+\d{4})[^\n]*+"
)
# A reservation of rights directly below a copyright line belongs to it.
_RIGHTS_RESERVED_PATTERN = (
    rf"(?:\n{_NON_ALNUM_PATTERN}all rights reserved{_NON_ALNUM_PATTERN}$)?"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)](?=\h)"
_IGNORED_PATTERN = rf"(?md)^{_NON_ALNUM_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_NUMBER_PATTERN})"
# Any run of signs and blanks within a line, except for a single space, which is already what it would become.
_SEPARATOR_PATTERN = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}\n]++"


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _strip_name_between(text: Column, before: str, after: str) -> Column:
    """Take out the few words between two phrases, wherever the lines break. Most texts lack the phrases' words."""
    pattern = rf"(\b{before})(?: \S++){{1,{MAX_NAME_WORDS}}}? ({after}\b)".replace(
        " ", r"\s++"
    )
    may_hold = text.contains(max(f"{before} {after}".split(), key=len))
    return when(may_hold, regexp_replace(text, pattern, "$1 $2")).otherwise(text)


def _with_canonical_lines(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its canonical ``lines``, in which a single space parts the words. Some lines are empty."""
    text = lower(make_valid_utf8(coalesce("text", lit(""))))
    text = _replace_literal(
        _replace_literal(_replace_literal(text, "\r\n", "\n"), "\r", "\n"), "&", " and "
    )
    text = regexp_replace(
        regexp_replace(text, _IGNORED_PATTERN, ""), _SEPARATOR_PATTERN, " "
    )
    # With a space before every word, a plain replacement finds the beginnings of words. Few texts need any.
    rows = rows.withColumn(
        "text", concat(lit(" "), _replace_literal(text, "\n", "\n "))
    )
    for before, after in NAME_DELIMITERS:
        rows = rows.withColumn("text", _strip_name_between(col("text"), before, after))
    respelled = reduce(
        lambda text, pair: _replace_literal(text, f" {pair[0]}", f" {pair[1]}"),
        SPELLING_VARIANTS.items(),
        col("text"),
    )
    text = when(
        col("text").rlike(f" (?:{'|'.join(SPELLING_VARIANTS)})"), respelled
    ).otherwise(col("text"))
    return rows.withColumn(
        "lines", transform(split(text, "\n"), lambda line: trim(line))
    ).drop("text")


def _join_lines(lines: Column) -> Column:
    return array_join(array_remove(lines, ""), " ")


def _extract_prefix(text: Column) -> Column:
    return substring_index(text, " ", PREFIX_WORDS)


def _prefilter_index(opening: Column) -> Column:
    return pmod(F.hash(opening), lit(1 << _PREFILTER_BITS))


class _LicenseCatalog(NamedTuple):
    """Known ``texts`` by their digest, their ``size`` in rows, the ``longest`` length, and the openings' ``sieve``."""

    texts: DataFrame
    size: int
    longest: int
    sieve: list[int]

    @classmethod
    def of(cls, known: DataFrame) -> _LicenseCatalog:
        rows = _with_canonical_lines(known.select("license", "text").dropna())
        text = col("text")
        rows = rows.groupBy(_join_lines(col("lines")).alias("text")).agg(
            F.min("license").alias("license")
        )
        rows = rows.select(
            "license",
            sha2(text, 256).alias("digest"),
            length(text).alias("length"),
            sha2(_extract_prefix(text), 256).alias("opening"),
            _prefilter_index(_extract_prefix(text)).alias("place"),
        )
        rows, seen = checkpoint_and_measure(
            rows, size=count("*"), longest=F.max("length"), sieve=collect_set("place")
        )
        return cls(
            rows.where("length > 0"),
            seen["size"],
            seen["longest"] or 0,
            sorted(seen["sieve"]),
        )

    def look_up(self, units: DataFrame, key: str, value: str) -> DataFrame:
        """``units`` with each ``value`` of the texts whose ``key`` is their ``digest``, or else with null."""
        known = self.texts.select(col(key).alias("digest"), value).distinct()
        if self.size <= MAX_BROADCAST_DIGESTS:
            return units.join(broadcast(known), "digest", "left")
        return skew_join(units, known, ["digest"])


def _build_candidate(text: Column, onward: Column | None = None) -> Column:
    return struct(
        sha2(text, 256).alias("digest"), lit(onward).cast("string").alias("onward")
    )


def _find_prefix_candidates(lines: Column, catalog: _LicenseCatalog) -> Column:
    """A unit for each of the filled ``lines`` that may open a known text, with enough of the text ``onward``."""

    def at(_: Column, place: Column) -> Column:
        opening = _extract_prefix(
            concat_ws(" ", *(get(lines, place + step) for step in range(PREFIX_WORDS)))
        )
        onward = array_join(F.slice(lines, place + 1, catalog.longest // 2 + 1), "\n")
        unit = _build_candidate(opening, substring(onward, 1, catalog.longest + 1))
        return when(_prefilter_index(opening).isin(catalog.sieve), unit)

    return array_compact(transform(lines, at))


def _compute_candidate_digests(docs: DataFrame, catalog: _LicenseCatalog) -> DataFrame:
    """Rows of ``doc_id``, its ``canonical_sha256``, and the ``digest`` of each stretch that may be a known text."""
    texts = _with_canonical_lines(docs).withColumn("filled", array_remove("lines", ""))
    filled = col("filled")
    paragraphs = transform(
        split(array_join("lines", "\n"), "\n\n+"),
        lambda part: trim(_replace_literal(part, "\n", " ")),
    )
    paragraphs = when(array_contains("lines", ""), paragraphs).otherwise(array())
    wholes = transform(
        concat(array(array_join(filled, " ")), paragraphs, filled),
        lambda text: _build_candidate(text),
    )
    units = texts.select(
        "doc_id",
        concat(wholes, _find_prefix_candidates(filled, catalog)).alias("units"),
    )
    units = units.withColumn("canonical_sha256", col("units")[0]["digest"])
    units = catalog.look_up(
        units.select("doc_id", "canonical_sha256", inline_outer("units")),
        "opening",
        "length",
    )

    ends_a_line = substr("onward", col("length") + 1, lit(1)).isin("", "\n")
    run = when(
        ends_a_line, sha2(_replace_literal(left("onward", "length"), "\n", " "), 256)
    )
    digests = units.select(
        "doc_id", "canonical_sha256", nvl2("onward", run, "digest").alias("digest")
    )
    return digests.where("digest IS NOT NULL")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """For each document: ``doc_id``, ``canonical_sha256``, ``whole_text_license`` and ``licenses``.

    ``known`` has rows of ``license`` and ``text``, by default those of ``license_catalog``. If several have the same
    canonical text, the least name counts. ``whole_text_license`` is the one that the entire document equals, or null.
    ``licenses`` lists in order all that the document, a paragraph or a line equals, and all of ``OPENING_WORDS`` words
    or more that any run of whole lines equals. A null text is empty, and a text without words equals nothing. Rows
    with the same id, or none, and the same canonical text give one row. Other columns are ignored.
    """
    catalog = _LicenseCatalog.of(
        load_known_licenses(docs.sparkSession) if known is None else known
    )
    matched = catalog.look_up(
        _compute_candidate_digests(
            repartition_if_small(docs.select("doc_id", "text")), catalog
        ),
        "digest",
        "license",
    )
    is_whole = col("digest") == col("canonical_sha256")
    documents = matched.where(is_whole | col("license").isNotNull()).groupBy(
        "doc_id", "canonical_sha256"
    )
    return documents.agg(
        F.min(when(is_whole, col("license"))).alias("whole_text_license"),
        sort_array(collect_set("license")).alias("licenses"),
    )
