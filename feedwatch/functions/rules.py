"""Business rules for feeds, batches and send attempts, shared by all jobs."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    when,
)

from feedwatch import codes
from feedwatch import columns as c
from feedwatch.functions.times import timestamp_literal, add_hours
from feedwatch.settings import GRACE_DAYS


def is_active() -> Column:
    """Check whether the feed is active."""
    return col(c.FEED_STATUS) == codes.FEED_ACTIVE


def is_monitored() -> Column:
    """Check whether the feed is active and its freshness check flag is exactly ``Y``."""
    return is_active() & (col(c.CHECK_INDICATOR) == "Y")


def is_open() -> Column:
    """Check whether the batch is still collecting files."""
    return col(c.STATUS) == codes.BATCH_OPEN


def is_completed() -> Column:
    """Check whether the batch completed successfully."""
    return col(c.STATUS) == codes.BATCH_COMPLETED


def is_failed() -> Column:
    """Check whether the batch failed."""
    return col(c.STATUS) == codes.BATCH_FAILED


def is_closed() -> Column:
    """Check whether the batch either completed or failed."""
    return col(c.STATUS).isin(codes.BATCH_COMPLETED, codes.BATCH_FAILED)


def is_exception_receipt() -> Column:
    """Check whether the receipt has an exception reason; null if its reason code is null."""
    return col(c.RECEIPT_REASON) != codes.REASON_NONE


def deadline() -> Column:
    """Return the batch's window end plus its wait hours; null if either is null."""
    return add_hours(col(c.WINDOW_END), col(c.WAIT_HOURS))


def grace_cutoff(clock: datetime, grace_days: int = GRACE_DAYS) -> Column:
    """Return the earliest deadline that is still within the grace period."""
    return timestamp_literal(clock - timedelta(days=grace_days))


def is_stale(due_at: Column, clock: datetime, grace_days: int = GRACE_DAYS) -> Column:
    """Check whether the deadline has been exceeded by strictly more than the grace period."""
    return due_at < grace_cutoff(clock, grace_days)


def latest_batch_value(value: Column | str) -> Column:
    """Aggregate to the value from the batch with the highest key, regardless of dates or status."""
    return max_by(value, c.BATCH)


def key_or_no_match(key: Column) -> Column:
    """Replace a null key with the ingestion service's no-match sentinel."""
    return coalesce(key, lit(codes.NO_MATCH_KEY))


def is_control_message() -> Column:
    """Check whether the message's target code exactly matches the control service's."""
    return col("target_cd") == codes.CONTROL_TARGET


def is_accepted() -> Column:
    """Check whether the send returned HTTP 200. A missing response yields false, never null."""
    return col("http_status").eqNullSafe(codes.HTTP_OK)


def explode_findings(**conditions: Column) -> Column:
    """Explode the names of the conditions that are true into one row each."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return explode(array_compact(array(*names)))
