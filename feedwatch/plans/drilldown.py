"""Intermediate sweep results as DataFrames, for debugging why a feed did or did not alert.

These views use the same operators as the sweep but stop at an earlier step.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from feedwatch import columns as c
from feedwatch.functions import envelope, rules
from feedwatch.functions.text import format_value
from feedwatch.functions.times import DAY, elapsed, format_timestamp
from feedwatch.operators import alerts, completeness, events, freshness
from feedwatch.operators.alerts import ALERT_KEY
from feedwatch.operators.completeness import BATCH_DETAILS, BATCH_FILE, FEED_FILE
from feedwatch.plans.monitor import get_open_batch_files
from feedwatch.settings import DEFAULT_CLOCK, SweepSettings
from feedwatch.sources.tables import Source, Tables, load_tables

_ENTRY_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Completeness check.


def open_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the batches that are still collecting files."""
    return _opened(load_tables(spark, source))


def awaited_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the expected files for feeds that have an open batch."""
    return _get_expected_files(load_tables(spark, source))


def awaited_files_with_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return expected files with their feed's name and targets (null for unconfigured feeds)."""
    tables = load_tables(spark, source)
    return completeness.with_feed(
        _get_expected_files(tables), tables.feeds, completeness.FEED_DETAILS
    )


def open_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receipts that belong to an open batch."""
    return _get_open_batch_receipts(load_tables(spark, source))


def receipt_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Left join expected files to open-batch receipt keys; unmatched files get null keys."""
    tables = load_tables(spark, source)
    matches_df = completeness.match_receipts(
        _get_expected_files(tables), _get_open_batch_receipts(tables)
    )
    return matches_df.select(*FEED_FILE, c.RECEIPT, c.BATCH)


def receipt_matches_with_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return expected files with the open batch of each matching receipt (null if unmatched)."""
    tables = load_tables(spark, source)
    receipts_df = tables.receipts.select(*BATCH_FILE)
    open_receipts_df = completeness.receipts_for_batches(
        receipts_df, _opened(tables), BATCH_DETAILS
    )
    matches_df = completeness.match_receipts(
        _get_expected_files(tables), open_receipts_df
    )
    return matches_df.select(*FEED_FILE, c.BATCH, *BATCH_DETAILS)


def receipt_match_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Fill null receipt match keys with the "no match" sentinel, for tools that expect it."""
    filled_keys = {key: rules.key_or_no_match(col(key)) for key in (c.RECEIPT, c.BATCH)}
    return receipt_matches(spark, source).withColumns(filled_keys)


def get_file_receipt_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per expected file, with its receipt status and extract date."""
    tables = load_tables(spark, source)
    return completeness.feed_checklist(tables.files, _opened(tables), tables.receipts)


def get_unreceived_file_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status rows of files that have not been received."""
    return get_file_receipt_status(spark, source).filter(completeness.is_missing())


def find_missing_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the expected files that have no receipt in any open batch."""
    tables = load_tables(spark, source)
    return completeness.missing_files(tables.files, _opened(tables), tables.receipts)


def build_file_status_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``get_open_batch_files`` as a feed key and a JSON ``entry`` of the other columns."""
    return _build_file_status_structs(spark, source).select(
        c.FEED, to_json("entry", _ENTRY_FORMAT).alias("entry")
    )


def aggregate_file_status_by_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each feed's file status entries into a JSON array sorted by file and batch key."""
    entries_json = to_json(sort_array(collect_list("entry")), _ENTRY_FORMAT)
    return (
        _build_file_status_structs(spark, source)
        .groupBy(c.FEED)
        .agg(entries_json.alias("entries"))
    )


def count_missing_files(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing files for each feed with an open batch; the count may be zero."""
    return _build_open_alerts(spark, source).select(c.FEED, "missing_count")


def get_missing_file_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each feed's missing file names into rows with their zero-based positions."""
    exploded_names = posexplode("missing_names").alias("position", "file_name")
    return _build_open_alerts(spark, source).select(c.FEED, exploded_names)


def format_missing_file_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feed's list of missing files, formatted as in its alert."""
    return _build_open_alerts(spark, source).select(c.FEED, "missing_files")


def get_open_alert_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extract date, feed name, application and script of each open-batch alert."""
    return _build_open_alerts(spark, source).select(
        c.FEED, "extract_dt", c.FEED_NAME, c.TARGET_APP, c.TARGET_SCRIPT
    )


def format_open_alert_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the message text of each open-batch alert."""
    return _build_open_alerts(spark, source).select(c.FEED, "message")


# Freshness check.


def get_monitored_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feeds covered by the freshness check."""
    return freshness.monitored_feeds(load_tables(spark, source).feeds)


def get_batch_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Select the batch columns used by the freshness check and give them readable names."""
    renames = {
        c.EXTRACT_DATE: "extract_dt",
        c.WINDOW_END: "window_end",
        c.WAIT_HOURS: "wait_hours",
    }
    batches_df = load_tables(spark, source).batches
    return batches_df.select(c.BATCH, c.FEED, *renames).withColumnsRenamed(renames)


def compute_batch_deadlines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the SLA deadline of each batch."""
    batches_df = load_tables(spark, source).batches
    return batches_df.select(c.BATCH, c.FEED, rules.deadline().alias("sla"))


def format_batch_deadlines(spark: SparkSession, source: Source) -> DataFrame:
    """Format each batch's deadline as it would appear in an alert."""
    deadline_text = format_value(format_timestamp(col("sla")))
    return compute_batch_deadlines(spark, source).select(
        c.BATCH, deadline_text.alias("sla_text")
    )


def find_expired_deadlines(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return all batches past their deadline and grace period, not only each feed's latest."""
    return compute_batch_deadlines(spark, source).filter(
        rules.is_stale(col("sla"), clock)
    )


def rank_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the batches within each feed by descending batch key."""
    batches_df = load_tables(spark, source).batches
    return freshness.ranked_batches(batches_df.select(c.BATCH, c.FEED))


def get_latest_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feed's latest batch, keeping all tied rows if its key is duplicated."""
    return freshness.latest_batches(load_tables(spark, source).batches, keep_ties=True)


def get_monitored_latest_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest batch of each monitored feed."""
    tables = load_tables(spark, source)
    monitored_df = freshness.monitored_latest(
        tables.feeds, freshness.latest_batches(tables.batches)
    )
    return monitored_df.select(c.FEED, c.FEED_NAME, c.BATCH, c.EXTRACT_DATE, "sla")


def compute_remaining_grace_days(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each monitored feed's latest deadline, the cutoff, and the remaining grace days."""
    cutoff = rules.grace_cutoff(clock)
    return get_monitored_latest_batches(spark, source).select(
        c.FEED,
        "sla",
        cutoff.alias("cutoff"),
        elapsed(cutoff, col("sla"), DAY).alias("days_left"),
    )


def format_delayed_alert_messages(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the message text of each delayed-feed alert."""
    alerts_df = alerts.delayed_alerts(load_tables(spark, source), SweepSettings(clock))
    return alerts_df.select(c.FEED, "message")


# Alert-to-event conversion.


def build_all_alerts(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the union of the open-batch and delayed-feed alerts."""
    return _build_alert_events(spark, source, clock).select(
        *ALERT_KEY, "missing_count", "sla", "message"
    )


def get_event_ids(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each alert's event ID at ``clock``, for tracing the event in queue logs."""
    return _build_alert_events(spark, source, clock).select(
        *ALERT_KEY, col("event.uuid").alias(c.EVENT)
    )


def get_event_timestamps(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the extract start and event timestamps of each alert's event, as strings."""
    timestamp_columns = "event.extractStartTimeStamp", "event.eventTimeStamp"
    return _build_alert_events(spark, source, clock).select(
        *ALERT_KEY, *timestamp_columns
    )


def get_event_fields(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Unpivot events to one row per alert and field (``member``), including default values."""
    event_fields = envelope.flat_members(col("event"))
    flattened_df = _build_alert_events(spark, source, clock).select(
        *ALERT_KEY, *event_fields
    )
    return flattened_df.unpivot(ALERT_KEY, None, "member", "value")


def get_event_bodies(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the JSON body that would be sent for each alert."""
    body = envelope.event_body(col("event"))
    return _build_alert_events(spark, source, clock).select(
        *ALERT_KEY, body.alias("body")
    )


def _opened(tables: Tables) -> DataFrame:
    return completeness.open_batches(tables.batches)


def _get_expected_files(tables: Tables) -> DataFrame:
    return completeness.awaited_files(tables.files, _opened(tables))


def _get_open_batch_receipts(tables: Tables) -> DataFrame:
    return completeness.receipts_for_batches(tables.receipts, _opened(tables))


def _build_file_status_structs(spark: SparkSession, source: Source) -> DataFrame:
    files_df = get_open_batch_files(spark, source)
    non_key_columns = [name for name in files_df.columns if name not in BATCH_FILE]
    return files_df.select(
        c.FEED, struct(c.FILE, c.BATCH, *non_key_columns).alias("entry")
    )


def _build_open_alerts(spark: SparkSession, source: Source) -> DataFrame:
    return alerts.open_alerts(load_tables(spark, source), SweepSettings())


def _build_alert_events(
    spark: SparkSession, source: Source, clock: datetime
) -> DataFrame:
    settings = SweepSettings(clock)
    alerts_df = alerts.all_alerts(load_tables(spark, source), settings)
    return events.alert_events(alerts_df, settings)
