"""Licence detection by matching digests of normalised text.

Normalisation removes the differences that the SPDX matching guidelines ignore: case, whitespace,
punctuation, list markers, copyright lines and spelling variants. The result must match a known text
exactly, so a licence with even one word changed is not mistaken for the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_set,
    concat,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedwatch.functions.evaluation import with_column_no_pushdown
from feedwatch.llm.documents import document_key, sanitize_text
from feedwatch.llm.known_licenses import known_licenses
from feedwatch.operators.joins import skew_join

_SIGNS = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_LINE = (
    rf"(?:copyright(?={_SIGNS}(?:©|c\)|\d{{4}}|(?<=[\[<])y))|©|(?<=\()c\) *\d{{4}}).*+"
    rf"(?:(\n){_SIGNS}all rights reserved{_SIGNS}$)?"
)
_LIST_MARK = r"(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)] "
# Strip the article "a"; otherwise "a GPL" would match "AGPL" once spaces are removed.
_ARTICLE = r"a(?<![a-z]a)(?![a-z])"
_VERSION_MARK = r"v(?:ersion|\.)? ?(?=\d)|\.(?<=\d\.)0(?!\d)"

# Maps equivalent spellings in licence texts to their canonical form.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id``, the ``digest`` of its normalised text, and licence ``matches``.

    A match on the full text takes precedence. Since notices are usually embedded in a document, any
    other text falls back to matching complete paragraphs and lines. Each match holds the ``scope``
    (``text``, ``paragraph`` or ``line``), the segment's one-based ``number`` and the ``license``,
    and matches are sorted by these fields. A segment shared by several licences matches all of
    them. Null or blank texts match nothing. Duplicate rows get identical results, other columns are
    ignored, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        licenses: Lookup table of ``license`` and ``text``. Defaults to ``known_licenses``.
    """
    licenses = known_licenses(docs.sparkSession) if licenses is None else licenses
    license_text = _join_lines(_normalize_lines("text"))
    digests = licenses.filter(license_text != "").select(
        _digest(license_text).alias("digest"), "license"
    )

    texts = docs.select(document_key().alias("key"), "text")
    normalized = with_column_no_pushdown(texts, "text", _normalize_lines("text"))
    segments = normalized.withColumn("whole", _join_lines(col("text"))).select(
        "key", inline(_candidate_segments())
    )
    segments = with_column_no_pushdown(segments, "digest", _digest(col("part"))).drop(
        "part"
    )
    is_full_text = col("scope") == "text"
    is_match = isnotnull("license")
    match = when(is_match, struct("scope", "number", "license"))
    matches_by_doc = (
        skew_join(segments, digests.distinct(), "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("key")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            sort_array(collect_set(match)).alias("matches"),
        )
    )
    joined = skew_join(texts, matches_by_doc, "key")
    full_text_matches = F.filter("matches", lambda x: x.scope == "text")
    matches = when(size(full_text_matches) > 0, full_text_matches).otherwise(
        col("matches")
    )
    return joined.select("key.doc_id", "digest", matches.alias("matches"))


def _normalize_lines(text: Column | str) -> Column:
    """Reduce text to the lower-case letters and digits used for matching, keeping line breaks."""
    line_start_pattern = rf"(?md)^{_SIGNS}(?:{_COPYRIGHT_LINE}|{_LIST_MARK})"
    text = regexp_replace(lower(sanitize_text(text)), line_start_pattern, "$1")
    text = replace(text, lit("&"), lit("and"))
    return regexp_replace(text, rf"{_ARTICLE}|{_VERSION_MARK}|[^\p{{L}}\p{{N}}\n]", "")


def _candidate_segments() -> Column:
    """Return the full text, its multi-line paragraphs and its lines, listing each span once."""

    def enumerate_segments(scope: str, segments: Column) -> Column:
        return transform(
            segments,
            lambda segment, i: struct(
                lit(scope).alias("scope"),
                (i + 1).alias("number"),
                segment.alias("part"),
            ),
        )

    paragraphs = transform(
        split(btrim("text", lit("\n")), "\n\n+"),
        lambda paragraph: when(paragraph.contains("\n"), _join_lines(paragraph)),
    )
    candidates = concat(
        enumerate_segments("paragraph", paragraphs),
        enumerate_segments("line", split("text", "\n")),
    )
    subsegments = F.filter(
        candidates, lambda x: (x.part != "") & (x.part != col("whole"))
    )
    return concat(enumerate_segments("text", array("whole")), subsegments)


def _join_lines(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))


def _digest(text: Column) -> Column:
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(text, 256)
