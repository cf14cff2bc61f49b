"""End-to-end monitoring pipeline for services that provide CSV exports instead of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwatch import columns as c
from feedwatch.plans.monitor import Monitor, with_event_fields
from feedwatch.plans.storage import ReceiptArchive, merge_batch_changes
from feedwatch.settings import GRACE_DAYS, SweepSettings
from feedwatch.sources.exports import load_export
from feedwatch.sources.schemas import TABLE_SCHEMAS, RECEIPTS_SCHEMA
from feedwatch.sources.senders import Sender, folder_queues
from feedwatch.sources.tables import load_tables


def load_merge_sweep(
    spark: SparkSession,
    export_dir: str,
    changes: DataFrame,
    output: str,
    clock: datetime,
    grace_days: int = GRACE_DAYS,
    sender: Sender | None = None,
) -> DataFrame:
    """Load the exports, merge the batch changes, sweep the stored tables, and publish the alerts.

    Each table's CSV files are read from ``<export_dir>/<table>``. Receipt exports may span several
    folders and overlap. Tables are written to ``<output>/tables``, which any job can use as its
    source. Returns each event with its latest HTTP status. Rerunning with the same clock adds no
    new events and sends only those that were not accepted.
    """
    tables_dir = f"{output}/tables"
    for name in ("batch_config", "batch_config_dtl", "batch_txn"):
        load_export(
            spark, f"{export_dir}/{name}", TABLE_SCHEMAS[name], f"{tables_dir}/{name}"
        )
    receipts_export = load_export(
        spark,
        f"{export_dir}/batch_txn_dtl",
        RECEIPTS_SCHEMA,
        f"{output}/delivered",
        store_clean=False,
    )
    ReceiptArchive(spark, f"{tables_dir}/batch_txn_dtl").load(receipts_export.clean)
    tables_with_changes = load_tables(spark, tables_dir).replacing(
        batch_txn_changes=changes
    )
    merge_batch_changes(spark, tables_with_changes, f"{tables_dir}/batch_txn/clean")

    monitor = Monitor(spark, output, sender or folder_queues(spark, output))
    published_df = monitor.sweep(
        load_tables(spark, tables_dir), SweepSettings(clock, grace_days)
    )
    events_df = with_event_fields(published_df).drop(c.QUEUE, "body")
    statuses_df = monitor.delivery_report(clock).select(c.EVENT, "last_status")
    joined_df = events_df.join(statuses_df, c.EVENT)
    return joined_df.select(*events_df.columns, col("last_status").alias("http_status"))
