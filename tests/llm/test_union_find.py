"""Tests for union-find on DataFrames."""

import random

from feedwatch.llm.union_find import union
from tests.llm.classes import find_connected_components


def test_chains_stars_and_incremental_edges_resolve_to_min_root(spark):
    rng = random.Random(7)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7, 7),
        (3, 2),
    ]
    edges += [(299, leaf) for leaf in range(200, 280)]
    new_edges = [(250, 130), (290, 291)]
    forest_df = union(spark.createDataFrame(edges, "src bigint, dst bigint"))
    forest_df = union(
        spark.createDataFrame(new_edges, "src bigint, dst bigint"), forest_df
    )
    expected_roots = enumerate(find_connected_components(300, edges + new_edges))
    assert sorted(map(tuple, forest_df.collect())) == [
        pair for pair in expected_roots if pair[0] != pair[1]
    ]
