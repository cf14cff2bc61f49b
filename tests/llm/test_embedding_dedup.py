"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from feedwatch.llm import queries
from feedwatch.llm.embedding_dedup import SignHashing, embedding_components
from tests.llm.classes import find_connected_components
from tests.llm.corpus import sort_rows, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, vectors: np.ndarray):
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    return spark.createDataFrame(table).repartition(3)


def make_vectors_with_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each input vector, generate a random unit vector with the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_tiled_large_clusters_and_chains_match_brute_force(spark):
    rng = np.random.RandomState(1)
    center = rng.normal(size=(1, 32))
    chain = [rng.normal(size=(1, 32))]
    for _ in range(12):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.93))
    cluster = make_vectors_with_cosine(rng, np.repeat(center, 120, axis=0), 0.95)
    vectors = rng.permutation(
        np.vstack([*chain, cluster, *[center] * 40, rng.normal(size=(120, 32))])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(len(vectors), np.argwhere(adjacency))
    result_df = embedding_components(
        make_embeddings_df(spark, vectors),
        recall=1 - 1e-7,
        bucket_rows=40,
        tile_rows=50,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in enumerate(roots)
    ]


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.RandomState(2)
    bases = rng.normal(size=(1_000, 64))
    vectors = np.vstack(
        [
            bases,
            make_vectors_with_cosine(rng, bases[:500], 0.90001),
            make_vectors_with_cosine(rng, bases[500:], 0.89999),
        ]
    )
    actual = sorted(
        embedding_components(
            make_embeddings_df(spark, vectors), bucket_rows=32
        ).collect()
    )
    assert np.mean([row.n_links for row in actual[:500]]) >= 0.99
    assert all(
        row.kept and row.n_links == 0 for row in actual[500:1_000] + actual[1_500:]
    )


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_planned_hash_tables_meet_recall_target_at_any_scale(vectors):
    hashing = SignHashing.planned(vectors, 0.9, 0.99, bucket_rows=512, seed=0)
    collision_prob = (1 - math.acos(0.9) / math.pi) ** hashing.bits
    assert (
        1 - collision_prob
    ) ** hashing.tables <= 0.005 and vectors / 2**hashing.bits <= 512


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [-1.0, -1.0]), (5, [1.0] * 5_000), (None, None)]
    expected += [
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (None, 0, None, False),
    ]
    result_df = embedding_components(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert embedding_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_returns_one_row_per_vector_on_sample_data(spark, small_dir):
    result_df = queries.embedding_duplicates(spark, small_dir)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        result_df.count()
        == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    )
