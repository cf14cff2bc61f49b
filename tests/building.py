"""Builders for test input tables. All names, addresses and malformed text are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedwatch import codes
from feedwatch import columns as c
from feedwatch.sources.schemas import TABLE_SCHEMAS

CLOCK = datetime(2024, 6, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, files: int = 1, **rows: Iterable[dict]) -> str:
    """Write each declared table round-robin to ``files`` part files; omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        (output_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        table_rows = list(rows.get(table_name, ()))
        for part in range(files):
            path = output_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(table_name, table_rows[part::files]), path)
    return str(output_dir)


def read_distinct_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table and deduplicate on its first column, keeping the last row for each key."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return list({row[TABLE_SCHEMAS[table_name].names[0]]: row for row in rows}.values())


def make_feed(key: int, **columns) -> dict:
    return {
        c.FEED: key,
        c.FEED_NAME: f"feed_{key}",
        c.FEED_STATUS: codes.FEED_ACTIVE,
        c.CHECK_INDICATOR: "Y",
        c.TARGET_APP: f"app_{key}",
        c.TARGET_OBJECT: f"obj_{key}",
        c.TARGET_SCRIPT: f"load_{key}",
        **columns,
    }


def make_expected_file(
    key: int, feed_key: int | None, name: str | None, **columns
) -> dict:
    return {c.FILE: key, c.FEED: feed_key, c.FILE_NAME: name, **columns}


def make_batch(
    key: int,
    feed_key: int | None,
    status: int | None = codes.BATCH_OPEN,
    end: datetime = datetime(2024, 5, 30),
    wait: str | None = "24",
    **columns,
) -> dict:
    return {
        c.BATCH: key,
        c.FEED: feed_key,
        c.STATUS: status,
        c.EXTRACT_DATE: end - DAY,
        c.WINDOW_BEGIN: end - DAY,
        c.WINDOW_END: end,
        c.WAIT_HOURS: wait and Decimal(wait),
        **columns,
    }


def make_receipt(
    key: int,
    feed_key: int | None,
    file_key: int | None,
    batch_key: int | None,
    **columns,
):
    return {
        c.RECEIPT: key,
        c.FEED: feed_key,
        c.FILE: file_key,
        c.BATCH: batch_key,
        **columns,
    }


def make_event(
    key: str, queue: str | None, feed_key: int | None, created_at: datetime, body="{}"
) -> dict:
    return {
        c.EVENT: key,
        c.QUEUE: queue,
        c.FEED: feed_key,
        c.CREATED: created_at,
        "body": body,
    }


EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "it's",
    '"q", r',
    "b\\s",
    "é",
    "é",
    "📦",
    "x\r\ny",
    "%s",
]


def _make_edge_case_lookups() -> dict[str, list[dict]]:
    lookup_rows = [
        (codes.FEED_ACTIVE, "CONFIG_STS", "ACTIVE"),
        (codes.BATCH_OPEN, "TXN_STS", "OPEN"),
        (codes.BATCH_FAILED, None, "FAILED"),
        (codes.TRIGGER_FAILED, "trgr_sts", None),
    ]
    return {
        "look_up_typ_cd": [
            {"look_up_typ_cd": "TXN_STS", "look_up_typ_cd_desc": "Batch status"}
        ],
        "look_up_typ_val": [
            dict(zip(TABLE_SCHEMAS["look_up_typ_val"].names, row))
            for row in lookup_rows
        ],
    }


ROUTES = [
    {c.QUEUE: "plain", "address": "queue://test.example/plain", "fifo": False},
    {c.QUEUE: "ordered", "address": "queue://test.example/ordered", "fifo": True},
]
