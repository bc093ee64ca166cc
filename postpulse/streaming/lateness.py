"""The late-post profile maintained by a streaming job.

The same per-account counts as the batch report (posts, posts received after
their window closed, the greatest lateness, posts received before their own
time) are kept as streaming state keyed by team and updated by every
micro-batch.  Each batch writes only the accounts it changed, keyed by its
batch id; readers serve the newest row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.delivery import late_post_profile
from postpulse.session import configure_streaming, run_dir
from postpulse.sources.ledger import BatchLedger
from postpulse.sources.tables import read_table
from postpulse.streaming.engagement import message_posts, run_to_end, sink_stateful_batch

PROFILE = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("posts", T.LongType()),
        T.StructField("late_posts", T.LongType()),
        T.StructField("max_lateness_seconds", T.DoubleType()),
        T.StructField("early_posts", T.LongType()),
    ]
)


def latest_profiles(changes: BatchLedger) -> DataFrame:
    """Per account, the row written by the highest batch id."""
    rows = changes.read(with_batch_id=True)
    values = [f.name for f in PROFILE.fields if f.name != "team"]
    latest = rows.groupBy("team").agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return latest.select("team", *[F.col(f"row.{c}").alias(c) for c in values])


def stream_late_post_profile(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    input_dir: str | None = None,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run the streaming late-post profile and serve the latest counts."""
    configure_streaming(spark)
    target = out or run_dir(spark, "stream-late-posts")
    changes = BatchLedger(spark, f"{target}/changes", PROFILE)
    accounts = read_table(spark, tables_dir, "accounts")
    posts = message_posts(spark, tables_dir, input_dir, max_files_per_trigger, kafka_options)
    profile = late_post_profile(posts, accounts)
    run_to_end(
        profile.writeStream.outputMode("update").foreachBatch(
            lambda batch, bid: sink_stateful_batch(changes, batch, bid)
        ),
        f"{target}/checkpoint",
        trigger,
    )
    return latest_profiles(changes)
