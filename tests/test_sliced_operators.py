"""Test that operators that split large groups into slices match their unsliced equivalents."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedwatch import columns as c
from feedwatch.operators.ordered import (
    nearest_rank,
    order_statistics,
    with_running_aggregates,
)
from tests.building import HOUR
from tests.comparing import assert_rows_equal


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 2, None]), st.none() | st.integers(-9, 9)),
        min_size=8,
    ),
    exclusive=st.booleans(),
    slice_rows=st.integers(1, 5),
)
def test_running_aggregates_match_window_functions(spark, rows, exclusive, slice_rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = spark.createDataFrame(indexed_rows, "place long, lane long, value long")
    agg_fns = {"total": F.sum, "least": F.min, "most": F.max}
    window = Window.partitionBy("lane").orderBy("place")
    window = window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    actual_df = with_running_aggregates(
        df,
        ["lane"],
        ["place"],
        exclusive=exclusive,
        slice_rows=slice_rows,
        **{name: (agg_fn, col("value")) for name, agg_fn in agg_fns.items()},
    )
    expected_df = df.withColumns(
        {name: agg_fn("value").over(window) for name, agg_fn in agg_fns.items()}
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_single_group_with_tied_sort_keys_splits_evenly(spark):
    df = spark.range(9000).withColumns({"lane": lit(1), "time": lit(0)})
    numbered_df = with_running_aggregates(df, ["lane"], ["time"], place=(F.sum, lit(1)))
    assert_rows_equal(
        numbered_df.select("place"), [(row_number,) for row_number in range(1, 9001)]
    )
    assert (
        max(spark.read.parquet(path).count() for path in numbered_df.inputFiles())
        < 4500
    )


def test_order_statistics_match_sorted_list(spark):
    rng = random.Random(0)
    groups = {
        None: [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(500)],
        1: [100 + rng.random() / 1000 for _ in range(200)],
        2: [rng.choice([0.0, 0.0, 3.0]) for _ in range(60)],
        3: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual_df = order_statistics(
        spark.createDataFrame(rows, "lane long, value double"),
        ["lane"],
        "value",
        median=nearest_rank(1, 2),
        high=nearest_rank(19, 20),
    )
    assert_rows_equal(
        actual_df,
        [
            (
                key,
                n,
                *(sorted(values)[math.ceil(rank) - 1] for rank in (n / 2, 19 * n / 20)),
            )
            for key, values in groups.items()
            for n in [len(values)]
        ],
    )


def reference_throttle(events):
    emitted_by_key = defaultdict(list)
    for row in sorted(events, key=lambda row: (row[c.CREATED], row[c.EVENT])):
        emitted = emitted_by_key[row[c.QUEUE], row[c.FEED]]
        if emitted and row[c.CREATED] < emitted[-1][3] + HOUR:
            emitted[-1][4] += 1
        else:
            emitted.append([row[c.EVENT], row[c.QUEUE], row[c.FEED], row[c.CREATED], 0])
    return [row for emitted in emitted_by_key.values() for row in emitted]
