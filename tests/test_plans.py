"""Tests for physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from feedwatch import columns as c
from feedwatch.operators.completeness import open_batches, receipts_for_batches
from feedwatch.operators.joins import skew_join
from feedwatch.plans import monitor
from feedwatch.sources.tables import load_catalog_tables, load_tables
from tests.comparing import assert_rows_equal

CHECKS = [
    monitor.get_open_batch_files,
    monitor.build_control_events,
    monitor.find_overdue_open_batches,
    monitor.find_missing_files_by_batch,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large tables: no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def test_control_events_scan_receipts_once_with_pruning_and_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(monitor.build_control_events(spark, small_dir))
    (read_schema,) = re.findall(
        r"batch_txn_dtl\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {c.BATCH, c.FEED, c.FILE}
    assert f"EqualTo({c.STATUS},100011)" in plan
    assert f"EqualTo({c.CHECK_INDICATOR},Y)" in plan


def test_bucketed_receipts_join_batches_without_shuffle(
    as_if_large, small_dir, plan_of
):
    for name in ("batch_txn", "batch_txn_dtl"):
        load_tables(as_if_large, small_dir)[name].write.bucketBy(
            4, c.BATCH
        ).saveAsTable(name)
    tables = load_catalog_tables(as_if_large, "default")
    joined_df = receipts_for_batches(
        tables.receipts, open_batches(tables.batches), [c.EXTRACT_DATE]
    )
    assert "Exchange" not in plan_of(joined_df)


def test_latest_batch_uses_partial_aggregation(spark, small_dir, plan_of):
    plan = plan_of(monitor.find_delayed_batches(spark, small_dir))
    assert "partial_max_by" in plan
    assert not re.findall("Window|Sort", plan)


def test_skew_join_splits_hot_key_unlike_regular_join(as_if_large, plan_of):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = as_if_large.range(30_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    counts_df = df.groupBy("key").count()
    regular_join_df, skew_join_df = (
        joined_df.groupBy("key", "count").agg(F.max("value"))
        for joined_df in (
            df.join(counts_df, "key", "left"),
            skew_join(df, counts_df, "key", "left"),
        )
    )
    assert_rows_equal(skew_join_df, regular_join_df.collect())
    assert "skew=true" in plan_of(skew_join_df)
    assert "skew=true" not in plan_of(regular_join_df)
