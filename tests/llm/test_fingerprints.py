"""Tests for polynomial prefix hashing."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedwatch.llm import fingerprints
from feedwatch.llm.fingerprints import PowerCache, PrefixHashes
from tests.llm.corpus import make_edge_case_rows, sort_rows


def reference_fingerprint(text: str) -> str:
    parts = [len(text)]
    for base, modulus in zip(fingerprints.BASES, fingerprints.MODULI):
        hash_value = 0
        for character in reversed(text):
            hash_value = (hash_value * base + ord(character) + 1) % modulus
        parts.append(hash_value)
    return "".join(f"{part:08x}" for part in parts)


@given(st.lists(st.text(), min_size=1))
def test_fingerprints_match_per_text_polynomial_hash(texts):
    actual = PrefixHashes(
        pa.array(["skipped", *texts])[1:], PowerCache()
    ).fingerprints()
    assert actual.to_pylist() == list(map(reference_fingerprint, texts))


@given(st.text("a\0\U0001f600", min_size=12, max_size=12), *[st.integers(0, 6)] * 3)
def test_span_hashes_match_iff_substrings_match(text, start_a, start_b, length):
    hashes = PrefixHashes(pa.array([text]), PowerCache())
    lengths = np.array([length])
    hashes_match = np.array_equal(
        hashes.spans(start_a, lengths), hashes.spans(start_b, lengths)
    )
    assert hashes_match == (
        text[start_a : start_a + length] == text[start_b : start_b + length]
    )


def test_compare_texts_and_common_extension_match_naive_scan(spark):
    rng = random.Random(2)
    rows = [
        ("", 0, "", 0),
        (None, 0, "a", 0),
        ("aaa", None, "aa", 0),
        ("ab", -1, "ab", 5),
    ]
    for _ in range(200):
        text = "".join(rng.choices("aé\U0001f600", [8, 1, 1], k=rng.randint(0, 60)))
        edit_pos = rng.randint(0, len(text))
        other = (
            text[:edit_pos]
            + rng.choice(["", "b", "aa"])
            + text[edit_pos + rng.randint(0, 2) :]
        )
        rows.append((text, rng.randint(0, 9), other, rng.randint(0, 9)))
    pairs_df = spark.createDataFrame(
        rows, "text string, at int, other string, other_at int"
    )
    comparison_col = fingerprints.compare_texts("text", to="other")
    for text, start, other, other_start, actual, extension in pairs_df.select(
        "*", comparison_col, fingerprints.common_extension(*map(col, pairs_df.columns))
    ).collect():
        text = text or ""
        prefix_len = len(commonprefix([text, other]))
        suffix_len = len(
            commonprefix([text[prefix_len:][::-1], other[prefix_len:][::-1]])
        )
        similarity = (
            (prefix_len + suffix_len) / max(len(text), len(other))
            if text or other
            else 1
        )
        assert actual == (
            reference_fingerprint(text),
            (reference_fingerprint(other), prefix_len, suffix_len, similarity),
        )
        assert (similarity == 1) == (text == other)
        is_valid_start = start is not None and start >= 0
        assert extension == (
            len(commonprefix([text[start:], other[other_start:]]))
            if is_valid_start
            else 0
        )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = odd_docs.select("doc_id", fingerprints.fingerprint()).collect()
    expected = [
        (doc_id, reference_fingerprint(text or ""))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert no_docs.select(fingerprints.fingerprint()).collect() == []
