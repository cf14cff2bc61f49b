"""Detect open and delayed batches, and publish one control event per alert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedwatch import columns as c
from feedwatch.codes import BATCH_OPEN
from feedwatch.functions import envelope
from feedwatch.functions.rules import is_accepted
from feedwatch.functions.times import format_path_timestamp
from feedwatch.operators import alerts, completeness, events, freshness
from feedwatch.operators.alerts import ALERT_KEY, KIND
from feedwatch.operators.publishing import Publisher, Route, route_to
from feedwatch.settings import (
    CONTROL_QUEUE,
    DEFAULT_CLOCK,
    GRACE_DAYS,
    ORDERED_CONTROL_QUEUE,
    SweepSettings,
)
from feedwatch.sources.database import Database
from feedwatch.sources.schemas import OUTBOX_SCHEMA, TEXT, build_schema, require_columns
from feedwatch.sources.senders import Sender, folder_queues
from feedwatch.sources.stored import StoredTable
from feedwatch.sources.tables import Source, Tables, load_tables
from feedwatch.sources.workspace import new_scratch_path

CONTROL_ROUTE = Route(CONTROL_QUEUE, address=CONTROL_QUEUE)

# The only columns a sweep reads, by table.
SWEEP_COLUMNS = {
    "batch_config": [
        c.FEED,
        c.FEED_STATUS,
        c.CHECK_INDICATOR,
        c.FEED_NAME,
        c.TARGET_APP,
        c.TARGET_SCRIPT,
    ],
    "batch_config_dtl": [c.FILE, c.FEED, c.FILE_NAME],
    "batch_txn": [
        c.BATCH,
        c.FEED,
        c.STATUS,
        c.EXTRACT_DATE,
        c.WINDOW_END,
        c.WAIT_HOURS,
    ],
    "batch_txn_dtl": [c.BATCH, c.FEED, c.FILE],
}
# From the two growing tables, a sweep needs only open and latest batches, and open-batch receipts.
_OPEN_BATCH_KEYS_SQL = f"SELECT {{batch_txn_sk}} FROM {{batch_txn}} WHERE {{batch_txn_sts_sk}} = {BATCH_OPEN}"
_LATEST_BATCH_KEYS_SQL = (
    "SELECT MAX({batch_txn_sk}) FROM {batch_txn} GROUP BY {batch_config_sk}"
)
SWEEP_ROW_FILTERS = {
    "batch_txn": (c.BATCH, f"{_OPEN_BATCH_KEYS_SQL} UNION {_LATEST_BATCH_KEYS_SQL}"),
    "batch_txn_dtl": (c.BATCH, _OPEN_BATCH_KEYS_SQL),
}


class Monitor:
    """Runs sweeps and stores their outbox and send logs under ``output``.

    A sweep is identified by its clock. A rerun adds no events and sends only those not recorded as
    accepted, so a sweep that failed while publishing can be resumed by running it again.
    """

    _OUTBOX = StructType([*OUTBOX_SCHEMA, *build_schema(alert_kind=TEXT)])

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        sender: Sender,
        route: Route = CONTROL_ROUTE,
    ) -> None:
        self.outbox = StoredTable(spark, f"{output}/outbox", self._OUTBOX)
        self._spark = spark
        self._output = output
        self._sender = sender
        self._route = route

    def sweep(self, tables: Tables, settings: SweepSettings) -> DataFrame:
        """Write one event per alert to the outbox, publish them, and return the stored rows.

        Raises ``DeliveryError`` if a send was not accepted, after all results have been stored.
        """
        for name, required_columns in SWEEP_COLUMNS.items():
            require_columns(tables[name], required_columns, name)
        clock = settings.clock
        events_df = events.alert_events(alerts.all_alerts(tables, settings), settings)
        outbox_df = events.to_outbox_rows(
            events_df, clock, KIND, queue_name=self._route.queue_name
        )
        self.outbox.append(outbox_df, format_path_timestamp(clock))
        stored_df = self.events(clock)
        self._publisher(clock).deliver(route_to(stored_df, self._route))
        return stored_df

    def events(self, clock: datetime) -> DataFrame:
        """Return the outbox rows for the sweep at ``clock``."""
        return self.outbox.read([format_path_timestamp(clock)])

    def sends(self, clock: datetime) -> DataFrame:
        """Return the send log for the sweep at ``clock``."""
        return self._publisher(clock).send_log.read()

    def delivery_report(self, clock: datetime) -> DataFrame:
        """Return the attempt count, successful run and last status for each event in a sweep."""
        events_df = self.events(clock).select(*ALERT_KEY, c.EVENT)
        history_df = self._publisher(clock).history()
        report_df = events_df.join(history_df, c.EVENT, "left").fillna(0, ["attempts"])
        return report_df.select(*ALERT_KEY, *history_df.columns)

    def _publisher(self, clock: datetime) -> Publisher:
        return Publisher(
            self._spark,
            f"{self._output}/sends/{format_path_timestamp(clock)}",
            self._sender,
        )


def run_monitor_sweep(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    grace_days: int = GRACE_DAYS,
    sender: Sender | None = None,
) -> DataFrame:
    """Run the completeness and freshness checks, publish the alerts, and return the outbox events.

    Without a ``sender``, event bodies are written to the folder ``<output>/queues``.
    """
    output = output or new_scratch_path(spark, "sweep")
    monitor = Monitor(spark, output, sender or folder_queues(spark, output))
    published_df = monitor.sweep(
        load_tables(spark, source), SweepSettings(clock, grace_days)
    )
    return with_event_fields(published_df)


def with_event_fields(outbox_df: DataFrame) -> DataFrame:
    """Return a sweep's outbox rows with the distinguishing event fields parsed from each body."""
    return outbox_df.withColumn("event", envelope.read_body(col("body"))).select(
        *ALERT_KEY,
        c.EVENT,
        c.QUEUE,
        col("event.eventMinor").alias("event_minor"),
        "event.entity",
        col("event.extractStartTimeStamp").alias("extract_text"),
        col("event.eventMessage").alias("message"),
        "body",
    )


def run_fifo_sweep(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    sender: Sender | None = None,
    address: str = ORDERED_CONTROL_QUEUE,
) -> DataFrame:
    """Publish a sweep to a FIFO queue, and return each event's group and deduplication IDs."""
    output = output or new_scratch_path(spark, "sweep")
    route = Route(ORDERED_CONTROL_QUEUE, address, fifo=True)
    monitor = Monitor(spark, output, sender or folder_queues(spark, output), route)
    monitor.sweep(load_tables(spark, source), SweepSettings(clock))
    accepted_df = monitor.sends(clock).filter(is_accepted())
    return accepted_df.select(c.EVENT, c.QUEUE, "group_id", "dedup_id", "send_order")


def load_sweep_tables(database: Database, consistent: bool = False) -> Tables:
    """Load a sweep's inputs from a database, reading each table once and in parallel.

    If there are concurrent writes, set ``consistent`` to read all four tables from one snapshot.
    """
    if consistent:
        return database.snapshot(SWEEP_COLUMNS, SWEEP_ROW_FILTERS)
    return Tables(lambda name: database.copy({name: SWEEP_COLUMNS[name]})[name])


def build_database_alerts(
    database: Database, settings: SweepSettings, consistent: bool = False
) -> DataFrame:
    """Run the completeness and freshness checks on the tables from ``load_sweep_tables``."""
    return alerts.all_alerts(load_sweep_tables(database, consistent), settings)


def get_open_batch_files(spark: SparkSession, source: Source) -> DataFrame:
    """For every feed with an open batch, list each expected file and whether it has arrived."""
    tables = load_tables(spark, source)
    open_batches_df = completeness.open_batches(tables.batches)
    return completeness.open_batch_files(
        tables.feeds, tables.files, open_batches_df, tables.receipts
    )


def build_open_batch_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Build one alert per feed with an open batch, listing its missing files."""
    return alerts.open_alerts(load_tables(spark, source), SweepSettings()).select(
        c.FEED,
        c.FEED_NAME,
        c.TARGET_APP,
        "missing_count",
        "missing_files",
        "extract_dt",
        "message",
    )


def find_delayed_batches(
    spark: SparkSession,
    source: Source,
    clock: datetime = DEFAULT_CLOCK,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Find the monitored feeds that are past their latest deadline by more than ``grace_days``."""
    tables = load_tables(spark, source)
    delayed_df = freshness.delayed_feeds(
        tables.feeds, tables.batches, clock, grace_days
    )
    return delayed_df.select(
        c.FEED, *completeness.FEED_DETAILS, c.EMAIL_LIST, c.EXTRACT_DATE, "sla"
    )


def build_delayed_batch_alerts(
    spark: SparkSession,
    source: Source,
    clock: datetime = DEFAULT_CLOCK,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Build one alert per delayed feed, stating its last extract and when the next was due."""
    alerts_df = alerts.delayed_alerts(
        load_tables(spark, source), SweepSettings(clock, grace_days)
    )
    return alerts_df.select(
        c.FEED, c.FEED_NAME, c.TARGET_APP, "extract_text", "sla_text", "message"
    )


def build_control_events(
    spark: SparkSession,
    source: Source,
    clock: datetime = DEFAULT_CLOCK,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return each alert's event envelope flattened into 16 columns, without publishing it."""
    settings = SweepSettings(clock, grace_days)
    alerts_df = alerts.all_alerts(load_tables(spark, source), settings)
    events_df = events.alert_events(alerts_df, settings)
    return events_df.select(*ALERT_KEY, *envelope.flat_members(col("event")))


def find_overdue_open_batches(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """List the open batches past their window end, with time overdue and missing file count."""
    tables = load_tables(spark, source)
    return completeness.overdue_batches(
        tables.feeds, tables.files, tables.batches, tables.receipts, clock
    )


def build_overdue_batch_alerts(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Build one alert per open batch past its window end, using only that batch's receipts."""
    settings = SweepSettings(clock, overdue_only=True, grain="batch")
    alerts_df = alerts.open_alerts(load_tables(spark, source), settings)
    return alerts_df.select(
        c.BATCH, c.FEED, "missing_count", "missing_files", "extract_dt", "message"
    )


def find_missing_files_by_batch(spark: SparkSession, source: Source) -> DataFrame:
    """List each open batch's missing files, including those the feed-level alert omits."""
    tables = load_tables(spark, source)
    open_batches_df = completeness.open_batches(tables.batches)
    return completeness.missing_files_by_batch(
        tables.files, open_batches_df, tables.receipts
    )
