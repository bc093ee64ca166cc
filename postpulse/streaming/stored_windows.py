"""Engagement windows kept as sums in a table instead of in streaming state.

Each micro-batch adds the sums of its own posts, per team and window, to a
table.  A window's result is what its rows add up to, so a post that comes
weeks late still counts, and the job keeps no state, however long it runs.

Every so many batches, the days touched since the last time are folded: their
rows are replaced by one per team and window.  That costs as much as those days
hold, not as much as the job has seen, and readers find few rows per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.windows import added_sums, summed_windows, window_sums
from postpulse.session import configure_streaming, run_dir
from postpulse.sources.ledger import BatchLedger
from postpulse.streaming.engagement import message_posts, run_to_end

SUMS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("interactions", T.LongType()),
        T.StructField("followers", T.DoubleType()),
        T.StructField("counted", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)


def sums_ledger(spark: SparkSession, root: str) -> BatchLedger:
    return BatchLedger(spark, root, SUMS, partition_by=["day"], replaceable=["day"])


def with_day(sums: DataFrame) -> DataFrame:
    return sums.withColumn("day", F.date_format("start", "yyyy-MM-dd"))


def fold_days(ledger: BatchLedger, batch_id: int | None = None) -> list[str]:
    """Replace the rows of each day written to since the last fold by their sums.

    Returns those days.  A fold repeated with its ``batch_id`` does nothing.
    """
    last = ledger.commits().where("replaced_column is not null").agg(F.max("batch_id")).first()[0]
    rows = ledger.read(with_batch_id=True)
    # Both columns are folder names: older batches are not opened, and no sums are read.
    days = [r.day for r in rows.where(F.col("batch_id") > (-1 if last is None else last)).select("day").distinct().collect()]
    if days:
        folded = with_day(added_sums(ledger.read().where(F.col("day").isin(days))))
        ledger.write(folded, batch_id, replace=("day", days), writer="fold")
    return sorted(days)


def add_batch(ledger: BatchLedger, sums: DataFrame, batch_id: int, fold_every: int) -> None:
    """Add a micro-batch's sums, once however often it runs, and fold when it is time."""
    ledger.write(with_day(sums), batch_id, writer="stream")
    if (batch_id + 1) % fold_every == 0:
        fold_days(ledger, batch_id)


def stream_windowed_engagement_stored(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    input_dir: str | None = None,
    kafka_options: dict[str, str] | None = None,
    fold_every: int = 100,
    trigger: dict | None = None,
) -> DataFrame:
    """Engagement per team and 15-second window of the topic, without streaming state.

    The sums lie under ``<out>/sums``; a restart with the same ``out`` goes on
    where the job stopped, and a batch repeated after a failure counts once.
    """
    configure_streaming(spark)
    target = out or run_dir(spark, "stream-engagement-stored")
    ledger = sums_ledger(spark, f"{target}/sums")
    posts = message_posts(spark, tables_dir, input_dir, max_files_per_trigger, kafka_options)
    add = lambda batch, batch_id: add_batch(ledger, window_sums(batch), batch_id, fold_every)
    run_to_end(posts.writeStream.foreachBatch(add), f"{target}/checkpoint", trigger)
    return summed_windows(added_sums(ledger.read()))
