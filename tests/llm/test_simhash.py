"""Test SimHash components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from feedwatch.llm import queries
from feedwatch.llm.documents import read_table
from feedwatch.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.classes import find_connected_components
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize(
    "radius, shard_rows, tile_rows", [(2, 100, 8), (5, 10**6, 10**6), (0, 50, 50)]
)
def test_components_match_brute_force_across_shard_and_tile_sizes(
    spark, radius, shard_rows, tile_rows
):
    rng = random.Random(9)
    base_texts = [generate_text(rng, 120) for _ in range(4)]
    texts = [
        f"{rng.choice(base_texts)} {generate_text(rng, rng.randint(0, 3))}"
        for _ in range(400)
    ]
    fingerprints = list(map(reference_simhash, texts))
    expected = reference_components(fingerprints, radius)
    assert radius == 0 or len(set(expected)) < len(set(fingerprints)) - 50
    docs_df = make_documents(spark, list(enumerate(texts)))
    actual = simhash_components(docs_df, 3, radius, shard_rows, tile_rows).collect()
    assert sorted((row.doc_id, row.component_id) for row in actual) == list(
        enumerate(expected)
    )


def test_sample_fingerprints_and_components_match_reference(spark, small_dir):
    docs = sorted(read_table(spark, small_dir, "documents").collect())
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    assert sorted(
        map(tuple, queries.simhash_duplicates(spark, small_dir).collect())
    ) == [
        (doc.doc_id, f"{fingerprint:016x}", docs[root].doc_id)
        for doc, fingerprint, root in zip(
            docs, fingerprints, reference_components(fingerprints, 2)
        )
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = simhash_components(odd_docs).collect()
    assert sort_rows(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == sort_rows(
        (doc_id, reference_simhash(text), doc_id if split_words(text) else 1)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    expected_rows = {
        row for row in odd_docs.collect() if split_words(row.text) or row.doc_id == 1
    }
    assert sort_rows(drop_near_duplicates(odd_docs).collect()) == sort_rows(
        expected_rows
    )
    assert drop_near_duplicates(no_docs).collect() == []
