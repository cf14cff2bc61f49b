"""Pairwise comparison of the rows in each bucket, one pair of size-bounded tiles at a time.

Row pairs are never materialized as DataFrame rows, and a bucket of any size can be distributed
across as many tasks as it has tile pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwatch.llm.steps import materialize_step
from feedwatch.operators.joins import skew_join

Comparison = Callable[[pa.Table, pa.Table], dict[str, np.ndarray]]


def compare_tiles(
    df: DataFrame,
    compare: Comparison,
    output_schema: str,
    tile_rows: int,
    max_level_diff: int = 0,
) -> DataFrame:
    """Apply ``compare(left, right)`` to the tile pairs in each bucket and combine the results.

    Args:
        df: Input with a ``bucket``, an integer ``level``, a ``node`` that is unique within the
            bucket, and any other columns ``compare`` needs. It is scanned twice.
        compare: Called once per tile pair. When a tile is paired with itself, ``left is right``.
        output_schema: DDL schema of the columns returned by ``compare``.
        tile_rows: Approximate maximum rows per tile. All rows in a tile have the same level.
        max_level_diff: Maximum level difference at which two tiles are compared.
    """
    oversized_buckets = (
        df.groupBy("bucket", "level")
        .count()
        .where(col("count") > tile_rows)
        .groupBy("bucket")
        .agg(ceil(F.max("count") / tile_rows).alias("cuts"))
    )
    num_splits = coalesce("cuts", lit(1))
    level = col("level")
    tile = level * num_splits + pmod(xxhash64("node"), num_splits)
    partner_tiles = sequence(
        (level - max_level_diff) * num_splits,
        (level + max_level_diff + 1) * num_splits - 1,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def compare_pair(key: tuple, pair: pa.Table) -> pa.Table:
        _, low, high = key
        left = right = pair.combine_chunks()
        if low != high:
            left, right = (
                left.filter(pc.equal(pair["tile"], tile_id)) for tile_id in (low, high)
            )
        return (
            pa.table(compare(left, right), arrow_schema)
            if left and right
            else arrow_schema.empty_table()
        )

    return (
        skew_join(df, materialize_step(oversized_buckets, "crowded"), "bucket", "left")
        .select(
            *df.columns, tile.alias("tile"), explode(partner_tiles).alias("partner")
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("partner")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_pair, output_schema)
    )


def component_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, given ``src``-``dst`` edges.

    This lets a tile pair emit one edge per row, regardless of how many row pairs match.
    """
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents
