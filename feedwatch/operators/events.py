"""Build control events from alerts and inbound messages, and parse serialized events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    isnull,
    lit,
    map_filter,
    map_keys,
    nullif,
    size,
    uuid,
    when,
)

from feedwatch import codes
from feedwatch import columns as c
from feedwatch.functions import envelope
from feedwatch.functions.evaluation import with_column_no_pushdown
from feedwatch.functions.json_values import (
    EXTRACT_MEMBER,
    JsonValue,
    member_text,
    parse_strict,
)
from feedwatch.functions.rules import is_control_message
from feedwatch.functions.text import UNSET, format_value
from feedwatch.functions.times import timestamp_literal, parse_timestamp_seconds
from feedwatch.operators.alerts import KIND
from feedwatch.operators.joins import skew_join
from feedwatch.settings import CONTROL_QUEUE, SweepSettings


def alert_events(alerts: DataFrame, settings: SweepSettings) -> DataFrame:
    """Add an ``event`` to each alert, using the feed's target application as the entity."""
    id_cols = col(KIND), col(c.FEED), col(c.BATCH), timestamp_literal(settings.clock)
    event = envelope.control_event(
        event_id=(
            uuid() if settings.id_mode == "random" else envelope.stable_id(*id_cols)
        ),
        message=col("message"),
        feed_name=col(c.FEED_NAME),
        exception_type=lit(codes.BUSINESS_EXCEPTION),
        entity=col(c.TARGET_APP),
        extract_text=col("extract_text"),
        clock=settings.clock,
    )
    return alerts.withColumn("event", event)


def control_messages(messages: DataFrame) -> DataFrame:
    """Return the messages addressed to the control service, deduplicating redeliveries."""
    return messages.filter(is_control_message()).distinct()


def with_sending_feed(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the sending feed's name and target object, plus an ``is_configured`` flag."""
    feed_lookup = feeds.select(
        c.FEED, c.FEED_NAME, c.TARGET_OBJECT, lit(True).alias("is_configured")
    )
    return skew_join(messages, feed_lookup, c.FEED, "left").fillna(
        False, ["is_configured"]
    )


def exception_events(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Add an ``event`` to each message. Messages must already be joined to their feeds.

    The entity is the feed's target object, and the sender's extract time is passed through
    unchanged. The event ID depends only on the message, so redeliveries get the same ID.
    """
    event = envelope.control_event(
        event_id=envelope.stable_id(lit("exception"), col(c.MESSAGE)),
        message=col("event_msg"),
        feed_name=col(c.FEED_NAME),
        exception_type=col("exception_type"),
        entity=col(c.TARGET_OBJECT),
        extract_text=format_value(member_text(col("body"), EXTRACT_MEMBER)),
        clock=as_of,
    )
    return messages.withColumn("event", event)


def to_outbox_rows(
    events: DataFrame,
    created_at: datetime,
    *extra_cols: str,
    queue_name: str = CONTROL_QUEUE
) -> DataFrame:
    """Serialize each ``event`` to the outbox schema and append ``extra_cols``."""
    return events.select(
        col("event.uuid").alias(c.EVENT),
        lit(queue_name).alias(c.QUEUE),
        c.FEED,
        envelope.event_body(col("event")).alias("body"),
        timestamp_literal(created_at).alias(c.CREATED),
        *extra_cols,
    )


def with_envelope_error(outbox: DataFrame) -> DataFrame:
    """Add the first validation error as ``reason``, or null if ``body`` is a valid control event."""
    document = JsonValue(col("document"))
    member_names = map_keys("members")
    expected_names = lit(list(envelope.MEMBERS))
    mistyped_members = map_filter(
        "members",
        lambda name, value: ~when(
            name == envelope.OBJECT_MEMBER, JsonValue(value).has_type("object")
        ).otherwise(
            JsonValue(value).has_type("string") | JsonValue(value).has_type("null")
        ),
    )
    event_time = parse_timestamp_seconds(document.member("eventTimeStamp").text)
    reason = (
        when(~document.is_present, "malformed")
        .when(isnull("members"), "not_an_object")
        .when(
            array_size(array_except(expected_names, member_names)) > 0, "absent_member"
        )
        .when(array_size(member_names) > len(envelope.MEMBERS), "extra_member")
        .when(size(mistyped_members) > 0, "mistyped_member")
        .when(isnull(event_time), "bad_event_time")
    )
    return (
        outbox.withColumn("document", parse_strict(col("body")))
        .withColumn("members", document.members)
        .transform(with_column_no_pushdown, "reason", reason)
        .drop("document", "members")
    )


def parse_events(validated_outbox: DataFrame) -> DataFrame:
    """Parse each valid body (null ``reason``) into its 16 members, keeping invalid bodies as is.

    Unset members become null, and the event time is converted to a timestamp.
    """
    members = {
        name: nullif(col("event")[name], lit(UNSET)) for name in envelope.MEMBERS
    }
    members["eventTimeStamp"] = parse_timestamp_seconds(col("event.eventTimeStamp"))
    is_valid, body = isnull("reason"), col("body")
    parsed = validated_outbox.withColumn(
        "event", envelope.read_body(when(is_valid, body))
    )
    return parsed.withColumns({**members, "body": when(~is_valid, body)}).drop("event")
