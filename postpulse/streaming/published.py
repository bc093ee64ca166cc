"""Engagement windows from the topic folders that the publishing jobs write.

The stream follows the folders' log of finished writes and reads the messages
of each from its own folders.  So a write that is under way or was given up is
never seen, and no message is listed or read again later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.windows import added_sums, summed_windows
from postpulse.plans.jobs import publish_posts
from postpulse.session import configure_streaming, run_dir
from postpulse.sources.ledger import BatchLedger
from postpulse.sources.topics import topic_folder
from postpulse.streaming.engagement import run_to_end
from postpulse.streaming.full_run import sent_sums
from postpulse.streaming.stored_windows import add_batch, sums_ledger


def published_windows(
    topics: BatchLedger, target: str, writes_at_once: int = 100, fold_every: int = 100, trigger: dict | None = None
) -> DataFrame:
    """Engagement per payload team and 15-second window of all messages in ``topics``.

    A restart with the same ``target`` reads only what was published since.
    """
    configure_streaming(topics.spark)
    ledger = sums_ledger(topics.spark, f"{target}/sums")
    add = lambda commits, batch_id: add_batch(ledger, sent_sums(topics.rows_of(commits)), batch_id, fold_every)
    run_to_end(topics.finished_writes(writes_at_once).writeStream.foreachBatch(add), f"{target}/checkpoint", trigger)
    return summed_windows(added_sums(ledger.read()))


def stream_published_engagement(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the source posts to topic folders and stream their windows from there."""
    target = out or run_dir(spark, "published-engagement")
    publish_posts(spark, tables_dir, out=f"{target}/topics")
    return published_windows(topic_folder(spark, f"{target}/topics"), f"{target}/windows")
