"""Continuous ingest of the topic into a typed posts table, with a
quarantine table for messages no window can count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.decode import DECODED_COLUMNS, decode_fields
from postpulse.functions.codec import reject_reason
from postpulse.schema import DECODED_POST
from postpulse.session import configure_streaming, run_dir
from postpulse.sources.ledger import BatchLedger
from postpulse.streaming.engagement import message_stream, run_to_end

QUARANTINED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_text", T.StringType()),
    ]
)


def ingest_batch(messages: DataFrame, posts: BatchLedger, quarantine: BatchLedger, batch_id: int) -> None:
    """Decode one batch once and split it between the two tables."""
    fields = decode_fields(messages).persist()
    try:
        timed = fields.where(F.col("event_time").isNotNull()).select(*DECODED_COLUMNS)
        rejected = fields.where(F.col("event_time").isNull()).select(
            "topic",
            "partition",
            "offset",
            reject_reason(F.col("value")).alias("reason"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("raw_text"),
        )
        posts.write(timed, batch_id)
        quarantine.write(rejected, batch_id)
    finally:
        fields.unpersist()


def run_ingest(messages: DataFrame, posts: BatchLedger, quarantine: BatchLedger, checkpoint: str, trigger: dict | None = None) -> None:
    """Run the ingest over a message stream until it is drained."""
    run_to_end(
        messages.writeStream.foreachBatch(lambda batch, bid: ingest_batch(batch, posts, quarantine, bid)),
        checkpoint,
        trigger,
    )


def stream_decode_posts(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    input_dir: str | None = None,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Ingest the topic; return the posts table (rejects are quarantined
    under ``<out>/quarantine``)."""
    configure_streaming(spark)
    target = out or run_dir(spark, "stream-ingest")
    posts = BatchLedger(spark, f"{target}/posts", DECODED_POST)
    quarantine = BatchLedger(spark, f"{target}/quarantine", QUARANTINED)
    messages = message_stream(spark, tables_dir, input_dir, max_files_per_trigger, kafka_options)
    run_ingest(messages, posts, quarantine, f"{target}/checkpoint", trigger)
    return posts.read()
