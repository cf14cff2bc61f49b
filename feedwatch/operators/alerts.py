"""Build alerts and their messages from the results of the completeness and freshness checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit

from feedwatch import columns as c
from feedwatch.functions.text import (
    parse_address_list,
    format_template,
    format_list,
    format_value,
)
from feedwatch.functions.times import format_timestamp
from feedwatch.operators import completeness, freshness
from feedwatch.settings import SweepSettings
from feedwatch.sources.tables import Tables

KIND = "alert_kind"
OPEN = "open"
DELAYED = "delayed"
ALERT_KEY = [KIND, c.FEED]


def open_alerts(tables: Tables, settings: SweepSettings) -> DataFrame:
    """Build one alert per feed with an open batch and an expected file, even if none are missing.

    At batch grain, build one alert per open batch instead, identified by ``batch_txn_sk``.
    """
    inputs = tables.files, _batches_to_check(tables, settings), tables.receipts
    if settings.grain == "batch":
        checklist = completeness.batch_checklist(*inputs)
        summary = completeness.summarize_checklist(checklist, [c.FEED, c.BATCH])
    else:
        summary = completeness.summarize_checklist(completeness.feed_checklist(*inputs))
        summary = summary.withColumn(c.BATCH, lit(None).cast("bigint"))
    formatted_cols = {
        "missing_files": format_list(col("missing_names")),
        "extract_text": format_value(format_timestamp(col("extract_dt"))),
    }
    template_cols = [
        c.FEED,
        "missing_count",
        *formatted_cols,
        c.TARGET_SCRIPT,
        c.TARGET_APP,
    ]
    feeds = tables.feeds.select(c.FEED, c.FEED_NAME, c.TARGET_APP, c.TARGET_SCRIPT)
    return (
        summary.join(feeds, c.FEED, "left")
        .withColumns(formatted_cols)
        .withColumn(
            "message", format_template(settings.open_template, *map(col, template_cols))
        )
    )


def delayed_alerts(tables: Tables, settings: SweepSettings) -> DataFrame:
    """Build one alert per delayed feed, stating its last extract and when the next was due."""
    formatted_cols = {
        "extract_text": format_value(format_timestamp(col(c.EXTRACT_DATE))),
        "sla_text": format_timestamp(col("sla")),
    }
    template_cols = [c.FEED, *formatted_cols, c.TARGET_SCRIPT, c.TARGET_APP]
    return (
        _delayed_feeds(tables, settings)
        .withColumns(formatted_cols)
        .withColumn(
            "message",
            format_template(settings.delayed_template, *map(col, template_cols)),
        )
    )


def all_alerts(tables: Tables, settings: SweepSettings) -> DataFrame:
    """Return the union of open and delayed alerts. A feed may raise both.

    ``missing_count`` is set only for open alerts, and ``sla`` only for delayed alerts.
    """
    common_cols = [c.FEED, c.FEED_NAME, c.TARGET_APP, "extract_text", "message"]
    return _union_alerts(
        open_alerts(tables, settings).select(*common_cols, c.BATCH, "missing_count"),
        delayed_alerts(tables, settings).select(*common_cols, "sla"),
    )


def alerting_feeds(tables: Tables, settings: SweepSettings) -> DataFrame:
    """Return only the kind, feed and ``sla`` of each alert, without scanning the receipts."""
    expected_files = completeness.awaited_files(
        tables.files, _batches_to_check(tables, settings)
    )
    return _union_alerts(
        expected_files.select(c.FEED).distinct(),
        _delayed_feeds(tables, settings).select(c.FEED, "sla"),
    )


def recipient_digest(alerts: DataFrame, feeds: DataFrame) -> DataFrame:
    """Summarize alerts for each recipient on the email lists of the alerting feeds."""
    alerts_by_feed = alerts.groupBy(c.FEED).agg(
        bool_or(col(KIND) == OPEN).alias("is_open"),
        bool_or(col(KIND) == DELAYED).alias("is_delayed"),
        F.min("sla").alias("sla"),
    )
    return (
        alerts_by_feed.join(feeds.select(c.FEED, c.EMAIL_LIST), c.FEED)
        .withColumn("recipient", explode(parse_address_list(col(c.EMAIL_LIST))))
        .groupBy("recipient")
        .agg(
            count("*").alias("feeds"),
            count_if("is_open").alias("open_alerts"),
            count_if("is_delayed").alias("delayed_alerts"),
            F.min("sla").alias("oldest_sla"),
        )
    )


def _batches_to_check(tables: Tables, settings: SweepSettings) -> DataFrame:
    overdue_at = settings.clock if settings.overdue_only else None
    return completeness.open_batches(tables.batches, overdue_at)


def _delayed_feeds(tables: Tables, settings: SweepSettings) -> DataFrame:
    return freshness.delayed_feeds(
        tables.feeds, tables.batches, settings.clock, settings.grace_days
    )


def _union_alerts(open_df: DataFrame, delayed_df: DataFrame) -> DataFrame:
    return open_df.select(lit(OPEN).alias(KIND), "*").unionByName(
        delayed_df.select(lit(DELAYED).alias(KIND), "*"), allowMissingColumns=True
    )
