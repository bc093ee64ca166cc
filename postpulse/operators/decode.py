"""Decoding topic messages into typed posts, and the quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.codec import decode_payload, parse_event_time, reject_reason

DECODED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "received_at",
    "event_time",
    "post_id",
    "likes",
    "comments",
    "followers",
    "team",
)


def decode_fields(messages: DataFrame) -> DataFrame:
    """Every message with its payload fields, the timestamp text kept.

    Columns: the message coordinates (topic, partition, offset), received_at,
    the six payload fields (``timestamp`` is the payload's text) and
    event_time.

    The payload is parsed exactly once per message.  The decoded struct is
    emitted through ``inline`` (one row per message, NULL fields for a NULL
    struct) because the optimizer does not push filters below a generator;
    with a plain projection, later filters on decoded fields (``event_time IS
    NOT NULL``, ``team IS NOT NULL``) would be pushed beneath it and parse the
    JSON again for every message.
    """
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("received_at"),
        "value",
        F.inline(F.array(decode_payload(F.col("value")))),
    ).withColumn("event_time", parse_event_time(F.col("timestamp")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed post per message, repeated deliveries included.

    An undecodable payload gives a row of NULL fields; nothing is dropped and
    nothing raises.
    """
    return decode_fields(messages).select(*DECODED_COLUMNS)


def timed_posts(messages: DataFrame) -> DataFrame:
    """Decoded posts that carry an event time (the ones windows can count)."""
    return decode_messages(messages).where(F.col("event_time").isNotNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages without an event time, each with the first reason that applies
    ('no_payload', 'bad_json', 'bad_time') and its payload as text, invalid
    UTF-8 bytes replaced by U+FFFD."""
    fields = decode_fields(messages).where(F.col("event_time").isNull())
    return fields.select(
        "topic",
        "partition",
        "offset",
        reject_reason(F.col("value")).alias("reason"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_text"),
    )


__all__ = [
    "DECODED_COLUMNS",
    "decode_fields",
    "decode_messages",
    "rejected_messages",
    "timed_posts",
]
