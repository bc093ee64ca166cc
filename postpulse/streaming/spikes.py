"""Alerts on engagement spikes, renewed whenever the streaming job publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.operators.ranking import rate_spikes
from postpulse.session import configure_streaming, run_dir
from postpulse.sources.ledger import BatchLedger
from postpulse.sources.tables import read_table
from postpulse.streaming.engagement import message_posts, publish_snapshots, snapshot_ledger

ALERT = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("engagement_rate", T.DoubleType()),
        T.StructField("baseline_windows", T.LongType()),
        T.StructField("baseline_rate", T.DoubleType()),
    ]
)


def engagement_spikes(
    spark: SparkSession,
    tables_dir: str,
    factor: float = 3.0,
    look_back: int = 3600,
    min_windows: int = 10,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    input_dir: str | None = None,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Windows far above their account's level of the past hour.

    Alerts are computed anew from each published snapshot, so a late post can
    raise or withdraw one, and are stored under ``<out>/alerts`` by batch id.
    A restart with the same ``out`` goes on where the job stopped.  Returns the
    last alerts.  ``trigger`` (such as ``{"processingTime": "15 seconds"}``)
    keeps the job running; by default it ends once the input is consumed.
    """
    configure_streaming(spark)
    target = out or run_dir(spark, "engagement-spikes")
    snapshots = snapshot_ledger(spark, f"{target}/snapshots")
    alerts = BatchLedger(spark, f"{target}/alerts", ALERT)
    accounts = read_table(spark, tables_dir, "accounts")

    def renew(batch_id: int) -> None:
        windows = snapshots.read_batch(batch_id)
        alerts.write(rate_spikes(windows, accounts, factor, look_back, min_windows), batch_id)

    posts = message_posts(spark, tables_dir, input_dir, max_files_per_trigger, kafka_options)
    publish_snapshots(posts, snapshots, f"{target}/checkpoint", after_snapshot=renew, trigger=trigger)
    return alerts.read_latest()
