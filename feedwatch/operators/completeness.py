"""Completeness checks that compare expected and received files for open batches.

Every receipt counts, regardless of receipt or feed status. Receipts are the large table, so they
are projected to their key columns, filtered to open batches and, where possible, deduplicated to
one row per file before being joined to the expected files.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from feedwatch import columns as c
from feedwatch.functions import rules
from feedwatch.functions.times import HOUR, elapsed, timestamp_literal
from feedwatch.operators.joins import skew_join

RECEIVED = "file_rcvd"
FEED_FILE = [c.FEED, c.FILE]
BATCH_FILE = [c.BATCH, c.FEED, c.FILE]
FEED_DETAILS = [c.FEED_NAME, c.TARGET_APP, c.TARGET_OBJECT, c.TARGET_SCRIPT]
BATCH_DETAILS = [
    c.STATUS,
    c.EXTRACT_DATE,
    c.WINDOW_BEGIN,
    c.WINDOW_END,
    c.EXPECTED_COUNTER,
    c.RECEIVED_COUNTER,
]


def open_batches(batches: DataFrame, overdue_at: datetime | None = None) -> DataFrame:
    """Return open batches, optionally only those whose window ended strictly before ``overdue_at``."""
    open_batches_df = batches.filter(rules.is_open())
    return (
        open_batches_df
        if overdue_at is None
        else open_batches_df.filter(col(c.WINDOW_END) < timestamp_literal(overdue_at))
    )


def awaited_files(files: DataFrame, open_batches_df: DataFrame) -> DataFrame:
    """Return the expected files for feeds that have a batch in ``open_batches_df``."""
    open_feed_keys = open_batches_df.select(c.FEED).distinct()
    return skew_join(
        files.select(*FEED_FILE, c.FILE_NAME), open_feed_keys, c.FEED, "left_semi"
    )


def receipts_for_batches(
    receipts: DataFrame, batches: DataFrame, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter receipts to the given ``batches`` and add ``batch_cols`` from the matching batch.

    This is the largest join in a sweep. It needs no shuffle if both tables are bucketed by batch.
    """
    how = "inner" if batch_cols else "left_semi"
    return receipts.join(batches.select(c.BATCH, *batch_cols), c.BATCH, how)


def with_feed(df: DataFrame, feeds: DataFrame, feed_cols: Sequence[str]) -> DataFrame:
    """Add ``feed_cols`` from each row's feed, or nulls if the feed is not configured."""
    return skew_join(df, feeds.select(c.FEED, *feed_cols), c.FEED, "left")


def unmatched_files(expected_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the expected files that have no receipt with the same feed and file keys."""
    return expected_files.join(
        receipts.select(*FEED_FILE).distinct(), FEED_FILE, "left_anti"
    )


def missing_files(
    files: DataFrame, open_batches_df: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the expected files that have no receipt in any open batch."""
    return unmatched_files(
        awaited_files(files, open_batches_df),
        receipts_for_batches(receipts, open_batches_df),
    )


def match_receipts(expected_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Left join expected files to their receipts and flag whether each file was received.

    Implemented as the union of an inner join and an anti join. Spark can split a file with many
    receipts across tasks in an inner join, but not on the right side of a left join.
    """
    matched = expected_files.join(receipts, FEED_FILE).withColumn(RECEIVED, lit(True))
    unmatched = unmatched_files(expected_files, receipts).withColumn(
        RECEIVED, lit(False)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def open_batch_files(
    feeds: DataFrame, files: DataFrame, open_batches_df: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Join each expected file to its receipts in open batches, with batch and feed details."""
    expected_files = with_feed(
        awaited_files(files, open_batches_df), feeds, FEED_DETAILS
    )
    open_receipts = receipts_for_batches(
        receipts.select(*BATCH_FILE), open_batches_df, BATCH_DETAILS
    )
    return match_receipts(expected_files, open_receipts).select(
        c.BATCH, c.FEED, *BATCH_DETAILS, c.FILE, c.FILE_NAME, *FEED_DETAILS, RECEIVED
    )


def arrived_files(receipts: DataFrame, open_batches_df: DataFrame) -> DataFrame:
    """Return one row per feed and file received in open batches, with their latest extract date."""
    open_receipts = receipts_for_batches(
        receipts.select(*BATCH_FILE), open_batches_df, [c.EXTRACT_DATE]
    )
    return open_receipts.groupBy(*FEED_FILE).agg(
        F.max(c.EXTRACT_DATE).alias(c.EXTRACT_DATE)
    )


def flag_received(
    expected_files: DataFrame, received_files: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join ``received_files``, which must be unique on ``join_keys``, and flag the matches."""
    flagged = expected_files.join(
        received_files.withColumn(RECEIVED, lit(True)), join_keys, "left"
    )
    return flagged.withColumn(RECEIVED, isnotnull(RECEIVED))


def feed_checklist(
    files: DataFrame, open_batches_df: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return one row per expected file, flagged if it was received in any open batch."""
    return flag_received(
        awaited_files(files, open_batches_df),
        arrived_files(receipts, open_batches_df),
        FEED_FILE,
    )


def batch_checklist(
    files: DataFrame, open_batches_df: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return one row per open batch and expected file, flagged if it was received in that batch."""
    expected_files = open_batches_df.select(c.BATCH, c.FEED, c.EXTRACT_DATE).join(
        files.select(c.FEED, c.FILE, c.FILE_NAME), c.FEED
    )
    open_receipts = skew_join(
        receipts.select(*BATCH_FILE), open_batches_df, c.BATCH, "left_semi"
    )
    return flag_received(expected_files, open_receipts.distinct(), BATCH_FILE)


def is_missing() -> Column:
    """Return a predicate for files that have not been received. A null flag counts as missing."""
    return ~col(RECEIVED).eqNullSafe(True)


def summarize_checklist(
    checklist: DataFrame, group_cols: Sequence[str] = (c.FEED,)
) -> DataFrame:
    """Aggregate ``missing_count``, ``missing_names`` and the latest ``extract_dt`` per group.

    Groups with no missing files are retained. Only the names of missing files are collected, and
    they are sorted by file key.
    """
    missing = collect_list(when(is_missing(), struct(c.FILE, c.FILE_NAME)))
    return checklist.groupBy(*group_cols).agg(
        count_if(is_missing()).alias("missing_count"),
        sort_array(missing)[c.FILE_NAME].alias("missing_names"),
        F.max(c.EXTRACT_DATE).alias("extract_dt"),
    )


def with_file_counts(
    batches: DataFrame, files: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Add ``expected_count`` and ``received_count`` without joining batches to individual files."""
    expected_counts = files.groupBy(c.FEED).agg(count("*").alias("expected_count"))
    received_counts = (
        receipts.select(*BATCH_FILE)
        .transform(skew_join, files.select(*FEED_FILE), FEED_FILE, "left_semi")
        .groupBy(c.BATCH, c.FEED)
        .agg(count_distinct(c.FILE).alias("received_count"))
    )
    with_counts = skew_join(
        batches.join(received_counts, [c.BATCH, c.FEED], "left"),
        expected_counts,
        c.FEED,
        "left",
    )
    return with_counts.fillna(0, ["expected_count", "received_count"])


def overdue_batches(
    feeds: DataFrame,
    files: DataFrame,
    batches: DataFrame,
    receipts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return open batches past their window end, with hours overdue and missing file counts."""
    overdue = open_batches(batches, overdue_at=as_of)
    with_counts = with_file_counts(
        overdue, files, receipts_for_batches(receipts, overdue)
    )
    return with_feed(with_counts, feeds, [c.FEED_NAME]).select(
        c.BATCH,
        c.FEED,
        c.FEED_NAME,
        c.WINDOW_END,
        elapsed(col(c.WINDOW_END), timestamp_literal(as_of), HOUR).alias(
            "hours_overdue"
        ),
        "expected_count",
        (col("expected_count") - col("received_count")).alias("missing_count"),
    )


def missing_files_by_batch(
    files: DataFrame, open_batches_df: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the files missing from each open batch.

    Each row shows when the file was last received and whether another open batch received it.
    """
    receipt_summary = (
        skew_join(
            receipts,
            open_batches_df.select(c.BATCH, lit(True).alias("is_open")),
            c.BATCH,
            "left",
        )
        .groupBy(*FEED_FILE)
        .agg(F.max("is_open").alias("is_open"), F.max(c.CREATED).alias("last_received"))
    )
    missing = batch_checklist(files, open_batches_df, receipts).filter(is_missing())
    # The file is missing from this batch, so any open batch that received it is a different one.
    return skew_join(missing, receipt_summary, FEED_FILE, "left").select(
        c.BATCH,
        c.FILE,
        c.FEED,
        col(c.FILE_NAME).alias("file_name"),
        isnotnull("is_open").alias("in_other_open_batch"),
        "last_received",
    )
