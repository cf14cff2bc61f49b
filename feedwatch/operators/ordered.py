"""Skew-resistant running aggregates and exact ranks.

A window partitioned by feed sends all rows of the largest feed to a single task. Instead, rows are
globally sorted by the grouping and ordering columns, then split into slices of bounded size
regardless of skew. Each slice of a group is aggregated to one row, a window over those few rows
computes the aggregate of all preceding slices, and the main window then runs within each slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from feedwatch.operators.joins import skew_join
from feedwatch.sources.workspace import materialize, scratch_scope

AggregateFn = Callable[[str], Column]
RankFn = Callable[[Column], Column]

_SLICE = "_slice"
_IS_ROW = "_is_row"


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    *,
    exclusive: bool = False,
    slice_rows: int = 20_000,
    **aggregates: tuple[AggregateFn, Column],
) -> DataFrame:
    """Add running aggregates over each group, from its first row to the current row.

    Args:
        rows: Input DataFrame. All rows and columns are preserved.
        group_cols: Grouping columns. Nulls form their own groups.
        order_cols: Sort order within a group. Ties are ordered arbitrarily.
        exclusive: Exclude the current row, so the first row of each group gets nulls.
        slice_rows: Maximum number of rows per slice.
        **aggregates: Maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``)
            and the expression to aggregate.
    """
    value_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}
    sliced = _range_partition(rows, [*group_cols, *order_cols], slice_rows).withColumns(
        value_exprs
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy(*group_cols, _SLICE)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        .dropna(how="all", subset=list(agg_exprs))
        .withColumn(_IS_ROW, lit(False))
    )

    # Seed each slice with an extra row that sorts first and holds the aggregates of earlier slices.
    slice_window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(_IS_ROW, *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    return (
        sliced.withColumn(_IS_ROW, lit(True))
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(slice_window) for name, expr in agg_exprs.items()}
        )
        .filter(_IS_ROW)
        .drop(_IS_ROW, _SLICE)
    )


def _range_partition(
    rows: DataFrame, order_cols: Sequence[Column | str], slice_rows: int
) -> DataFrame:
    """Sort globally and assign slice IDs, using a row hash to split long runs of ties.

    Range boundaries are determined by sampling. The input is therefore materialized to avoid
    computing it twice, and the output is materialized so that all consumers see the same slices.
    """
    slice_id = call_function("div", monotonically_increasing_id(), lit(slice_rows))
    with scratch_scope(rows.sparkSession, keep_last=True):
        partitioned = materialize(rows, "unsorted").repartitionByRange(
            *order_cols, F.hash(*rows.columns)
        )
        return materialize(
            partitioned.sortWithinPartitions(*order_cols).withColumn(_SLICE, slice_id),
            "slices",
        )


def nearest_rank(numerator: int, denominator: int) -> RankFn:
    """Return a rank function computing ``ceil(n * numerator / denominator)`` with integer math."""
    return lambda n: call_function(
        "div", n * numerator + (denominator - 1), lit(denominator)
    )


def order_statistics(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, **ranks: RankFn
) -> DataFrame:
    """Return each group's values at the given ranks and its ``value_count``, ignoring null values.

    Each rank is a function from ``value_count`` to a 1-based position. ``rows`` is scanned more
    than once. Nulls in ``group_cols`` form their own groups.
    """
    values = rows.filter(isnotnull(value_col)).select(
        struct(*group_cols).alias("key"), value_col
    )
    group_sizes = values.groupBy("key").agg(count("*").alias("value_count"))
    frequencies = values.groupBy("key", value_col).count()
    cumulative_counts = with_running_aggregates(
        frequencies, ["key"], [value_col], up_to_here=(F.sum, col("count"))
    )
    agg_exprs = [
        F.min(
            when(col("up_to_here") >= rank_fn(col("value_count")), col(value_col))
        ).alias(name)
        for name, rank_fn in ranks.items()
    ]
    stats = (
        skew_join(cumulative_counts, group_sizes, "key")
        .groupBy("key", "value_count")
        .agg(*agg_exprs)
    )
    return stats.select("key.*", "value_count", *ranks)
