"""Distributed union-find for the connected components of a graph with ``bigint`` nodes.

A forest is a DataFrame mapping each non-root ``node`` to its ``root``, the smallest node in its
component. Every iteration is materialized, so losing an executor costs at most one iteration. Large
components are only processed with partial aggregation or joins that Spark can split across tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from feedwatch.llm.steps import materialize_step
from feedwatch.operators.joins import skew_join


def union(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the components of each edge's ``src`` and ``dst``, starting from ``forest``.

    Each iteration attaches every root to its smallest adjacent root and applies path compression.
    Every two iterations at least halve the number of roots with edges, regardless of path length.
    """
    forests = [] if forest is None else [forest]
    while True:
        if forests:
            edges = find(find(edges, "src", forests[-1]), "dst", forests[-1])
        endpoints = greatest("src", "dst").alias("src"), least("src", "dst").alias(
            "dst"
        )
        edges = materialize_step(
            edges.filter(col("src") != col("dst")).select(*endpoints).distinct(),
            "links",
        )
        if edges.isEmpty():
            break
        forests.append(
            _compress_paths(edges.groupBy("src").agg(F.min("dst")).toDF("node", "root"))
        )
    if len(forests) < 2:
        return forests[0] if forests else edges.toDF("node", "root")
    # Merge starting from the last (smallest) forest so that the large ones are joined only once.
    merged_forest = reduce(
        lambda acc, df: find(df, "root", acc).unionByName(acc), reversed(forests)
    )
    return materialize_step(merged_forest, "forest")


def find(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = skew_join(df, forest.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by repeatedly replacing its parent with its grandparent."""
    while True:
        ancestors = skew_join(parents, parents.toDF("root", "above"), "root", "left")
        ancestors = materialize_step(ancestors, "forest")
        parents = ancestors.select("node", coalesce("above", "root").alias("root"))
        if ancestors.filter(isnotnull("above")).isEmpty():
            return parents
