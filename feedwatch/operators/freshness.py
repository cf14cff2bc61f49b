"""Freshness checks that detect stale feeds from the deadline of their latest batch.

"Latest" means the highest batch key, regardless of dates or status. Do not prune batches by date
beforehand, because old rows are exactly what these checks look for.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    inline,
    lit,
    struct,
)

from feedwatch import columns as c
from feedwatch.functions import rules
from feedwatch.functions.times import timestamp_literal, add_hours, whole_periods
from feedwatch.operators.ordered import with_running_aggregates
from feedwatch.settings import GRACE_DAYS


def monitored_feeds(feeds: DataFrame) -> DataFrame:
    """Return the feeds covered by the freshness check."""
    return feeds.filter(rules.is_monitored())


def latest_batches(batches: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Return the key, extract date and deadline (``sla``) of each feed's latest batch.

    Uses a single aggregation, so each task shuffles one row per feed. For sources with non-unique
    batch keys, ``keep_ties`` scans the batches again and returns every row with the highest key.
    """
    detail_cols = {c.EXTRACT_DATE: col(c.EXTRACT_DATE), "sla": rules.deadline()}
    if keep_ties:
        max_keys = batches.groupBy(col(c.FEED).alias("top_feed")).agg(
            F.max(c.BATCH).alias("top_key")
        )
        is_latest = col(c.FEED).eqNullSafe(col("top_feed")) & (
            col(c.BATCH) == col("top_key")
        )
        latest = batches.join(max_keys, is_latest, "left_semi")
        return latest.withColumns(detail_cols).select(c.FEED, c.BATCH, *detail_cols)
    return batches.groupBy(c.FEED).agg(
        F.max(c.BATCH).alias(c.BATCH),
        *(
            rules.latest_batch_value(value).alias(name)
            for name, value in detail_cols.items()
        ),
    )


def ranked_batches(batches: DataFrame) -> DataFrame:
    """Rank each feed's batches by descending key. Equal keys share a ``batch_rank``."""
    key_counts = batches.groupBy(c.FEED, c.BATCH).agg(count("*").alias("rows"))
    order_cols = [desc_nulls_first(c.BATCH)]
    cumulative_counts = with_running_aggregates(
        key_counts, [c.FEED], order_cols, rows_so_far=(F.sum, col("rows"))
    )
    ranks = cumulative_counts.select(
        col(c.FEED).alias("ranked_feed"),
        col(c.BATCH).alias("ranked_key"),
        (col("rows_so_far") - col("rows") + 1).alias("batch_rank"),
    )
    join_condition = [
        col(c.FEED).eqNullSafe(col("ranked_feed")),
        col(c.BATCH).eqNullSafe(col("ranked_key")),
    ]
    return batches.join(ranks, join_condition).drop("ranked_feed", "ranked_key")


def monitored_latest(feeds: DataFrame, latest_batches_df: DataFrame) -> DataFrame:
    """Join each monitored feed to its latest batch, dropping feeds with no batches."""
    return monitored_feeds(feeds).join(latest_batches_df, c.FEED)


def delayed_feeds(
    feeds: DataFrame,
    batches: DataFrame,
    as_of: datetime,
    grace_days: int = GRACE_DAYS,
    keep_ties: bool = False,
) -> DataFrame:
    """Return monitored feeds whose latest batch's deadline passed more than ``grace_days`` ago.

    Feeds that have never run, or whose latest batch has no deadline, are not considered delayed.
    """
    monitored = monitored_latest(feeds, latest_batches(batches, keep_ties))
    return monitored.filter(rules.is_stale(col("sla"), as_of, grace_days))


def feeds_behind_schedule(
    feeds: DataFrame, batches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return monitored feeds whose next window is overdue based on their frequency and SLA."""
    frequency = col(c.FREQUENCY_HOURS)
    last_windows = batches.groupBy(c.FEED).agg(
        F.max(c.WINDOW_END).alias("last_window_end")
    )
    next_due = add_hours(
        col("last_window_end"), frequency + coalesce(c.SLA_HOURS, lit(0))
    )
    return (
        monitored_feeds(feeds)
        .filter(frequency > 0)
        .join(last_windows, c.FEED)
        .filter(next_due < timestamp_literal(as_of))
        .select(
            c.FEED,
            "last_window_end",
            next_due.alias("next_due"),
            (whole_periods(next_due, timestamp_literal(as_of), frequency) + 1).alias(
                "cycles_behind"
            ),
        )
    )


def delays_by_grace(
    feeds: DataFrame, batches: DataFrame, as_of: datetime, grace_periods: Sequence[int]
) -> DataFrame:
    """Count the monitored feeds that would alert for each tenant and grace period (in days)."""
    counts_by_grace = [
        struct(
            lit(days).alias("grace_days"),
            count("*").alias("monitored_feeds"),
            count_if(rules.is_stale(col("sla"), as_of, days)).alias("delayed_feeds"),
        )
        for days in grace_periods
    ]
    return (
        monitored_feeds(feeds)
        .join(latest_batches(batches), c.FEED, "left")
        .groupBy(c.TENANT)
        .agg(array(*counts_by_grace).alias("outcomes"))
        .select(c.TENANT, inline("outcomes"))
    )
