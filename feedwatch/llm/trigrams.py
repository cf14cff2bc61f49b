"""Trigram inverted index and translation of regular expressions into index queries.

Based on Cox (2012). A query is a set of clauses, and each clause is a set of trigrams. A text can
match only if it contains every trigram of at least one clause. The index and queries are
case-insensitive, so a query may return false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Iterator, Mapping
from re import _parser as regex

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    explode_outer,
    greatest,
    lit,
    lower,
    octet_length,
    sequence,
    substring,
)

from feedwatch.llm.documents import document_key, sanitize_text
from feedwatch.llm.steps import constant_table

Query = frozenset[frozenset[str]]

# A single empty clause matches every text.
FULL_SCAN: Query = frozenset([frozenset()])

_MAX_ALTERNATIVES = 64
_BITS_PER_CLAUSE = 62


def build_postings(docs: DataFrame) -> DataFrame:
    """Return a (``trigram``, document ``key``) row for every trigram occurrence.

    Trigrams are taken from the UTF-8 bytes of the lowercased text. To search a corpus repeatedly,
    store the deduplicated rows sorted by trigram.
    """
    lowercase_bytes = lower(sanitize_text()).cast("binary")
    positions = sequence(lit(1), greatest(octet_length("folded") - 2, lit(1)))
    return (
        docs.select(document_key().alias("key"), lowercase_bytes.alias("folded"))
        .withColumn("place", explode_outer(positions))
        .select(substring("folded", col("place"), 3).alias("trigram"), "key")
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching document's ``key`` and the ``names`` of the queries it satisfies.

    Posting lists are intersected using a bitmask with one bit per trigram in a clause, so each task
    shuffles one row per document and clause regardless of trigram frequency. ``FULL_SCAN`` queries
    are not supported.
    """
    terms = []
    for name, query in queries.items():
        for clause_id, clause in enumerate(sorted(map(sorted, query))):
            trigrams = clause[:_BITS_PER_CLAUSE]
            full_mask = (1 << len(trigrams)) - 1
            terms += [
                (trigram, name, clause_id, full_mask, 1 << i)
                for i, trigram in enumerate(trigrams)
            ]
    schema = "trigram string, name string, clause int, whole bigint, mark bigint"
    terms_df = constant_table(index.sparkSession, terms, schema)
    terms_df = terms_df.withColumn("trigram", col("trigram").cast("binary"))
    return (
        index.join(broadcast(terms_df), "trigram")
        .groupBy("key", "name", "clause", "whole")
        .agg(bit_or("mark").alias("marks"))
        .filter(col("marks") == col("whole"))
        .groupBy("key")
        .agg(collect_set("name").alias("names"))
    )


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches the Java regular expression.

    Returns ``FULL_SCAN`` if no trigram is required or if Python parses the syntax differently.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(regex.parse(pattern, re.ASCII))
    except (re.error, FutureWarning, ValueError):
        return FULL_SCAN


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Build the query for a sequence of parsed regex items.

    Trigrams come from consecutive items that match a small set of exact strings. Alternations that
    cannot be enumerated contribute their own subqueries.
    """
    query, prefixes = FULL_SCAN, {""}
    for item in _flatten_items(items):
        strings = _exact_strings([item])
        if strings and len(prefixes) * len(strings) <= _MAX_ALTERNATIVES:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in strings}
            continue
        query, prefixes = _and_queries(
            query, _query_from_strings(prefixes)
        ), strings or {""}
        if not strings and item[0] is regex.BRANCH:
            query = _and_queries(query, _or_queries(map(_sequence_query, item[1][1])))
    return _and_queries(query, _query_from_strings(prefixes))


def _flatten_items(items: Iterable[tuple]) -> Iterator[tuple]:
    """Inline groups and unroll up to three required repetitions, using a wildcard for any more."""
    for opcode, value in items:
        if opcode is regex.SUBPATTERN:
            yield from _flatten_items(value[-1])
        elif opcode in (regex.MAX_REPEAT, regex.MIN_REPEAT, regex.POSSESSIVE_REPEAT):
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                yield regex.BRANCH, (None, [[], body])
                continue
            yield from _flatten_items([*body] * min(min_count, 3))
            if max_count != min(min_count, 3):
                yield regex.ANY, None
        else:
            yield opcode, value


def _exact_strings(items: Iterable[tuple]) -> set[str] | None:
    """Return all matching strings in lowercase, or None if too many or not all printable ASCII."""
    strings = {""}
    for opcode, value in _flatten_items(items):
        if opcode is regex.BRANCH:
            branches = [_exact_strings(branch) for branch in value[1]]
            alternatives = set().union(*branches) if all(branches) else None
        else:
            alternatives = _expand_character_class(
                value if opcode is regex.IN else [(opcode, value)]
            )
        if not alternatives or len(strings) * len(alternatives) > _MAX_ALTERNATIVES:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in alternatives}
    return strings


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    if len(members) > 1 and (regex.LITERAL, ord("[")) in members:
        raise ValueError("in Java this may open a nested class")
    characters = set()
    for opcode, value in members:
        if opcode not in (regex.LITERAL, regex.RANGE):
            return None
        first, last = value if opcode is regex.RANGE else (value, value)
        if first < ord(" ") or last > ord("~"):
            return None
        characters |= {chr(code).lower() for code in range(first, last + 1)}
    return characters


def _query_from_strings(strings: set[str]) -> Query:
    clauses = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )
    return _or_queries([frozenset(clauses)])


def _or_queries(queries: Iterable[Query]) -> Query:
    clauses = frozenset().union(*queries)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _and_queries(left: Query, right: Query) -> Query:
    """Combine two queries with AND.

    If that would produce too many clauses, fall back to the shorter query, which is less selective.
    """
    if FULL_SCAN not in (left, right) and len(left) * len(right) > _MAX_ALTERNATIVES:
        return min(left, right, key=len)
    return _or_queries([frozenset(lhs | rhs for lhs in left for rhs in right)])
