"""What the stream had published at the end of each hour, against the archive.

A published result holds every window so far, so storing each one whole would
repeat unchanged windows for ever.  Instead a window's row is stored once for
each hour that changed it, with the time at which a later row replaced it; any
published result can be read back from those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.rates import absolute_error, post_interactions, relative_error, stream_rate
from postpulse.functions.text import bound_text
from postpulse.operators.dimension import only_account_teams
from postpulse.operators.reconcile import batch_window_aggregates
from postpulse.operators.windows import tumbling

HOUR = "INTERVAL 1 HOUR"
SUMS = ("windows", "valid_windows", "absolute", "squared", "relative", "batch")


def refresh_time() -> Column:
    """End of the clock hour in which a message was received."""
    return F.date_trunc("hour", "received_at") + F.expr(HOUR)


def refresh_times(posts: DataFrame) -> DataFrame:
    """Ends of the clock hours in which a message was received."""
    return posts.select(refresh_time().alias("refreshed_at")).distinct()


def window_versions(posts: DataFrame, duration: int = 15) -> DataFrame:
    """Each window's row as published at ``refreshed_at`` and valid until
    ``replaced_at`` (NULL for its last)."""
    per_hour = (
        posts.where(F.col("event_time").isNotNull())
        .groupBy(
            "team",
            tumbling(F.col("event_time"), duration).alias("window"),
            refresh_time().alias("refreshed_at"),
        )
        .agg(
            F.sum(post_interactions(F.col("likes"), F.col("comments"))).alias("interactions"),
            F.sum(F.col("followers").cast("double")).alias("followers"),
            F.count("followers").alias("counted"),
        )
    )
    by_hour = Window.partitionBy("team", "window").orderBy("refreshed_at")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select(
        "team",
        bound_text(F.col("window.start")).alias("window_start"),
        bound_text(F.col("window.end")).alias("window_end"),
        F.sum("interactions").over(so_far).alias("interactions"),
        F.try_divide(F.sum("followers").over(so_far), F.sum("counted").over(so_far)).alias("average_followers"),
        "refreshed_at",
        F.lead("refreshed_at").over(by_hour).alias("replaced_at"),
    ).withColumn("engagement_rate", stream_rate(F.col("interactions"), F.col("average_followers")))


def published_at(versions: DataFrame, refreshed_at: str) -> DataFrame:
    """The whole result as published at one time, from the stored rows."""
    at = F.lit(refreshed_at).cast("timestamp")
    return versions.where((F.col("refreshed_at") <= at) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > at))).drop(
        "refreshed_at", "replaced_at"
    )


def error_history(versions: DataFrame, refreshes: DataFrame, archive_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per published result and account team: the error metrics of its
    comparison with the archive.

    A window's last row counts in every result from its own on, through a
    running total per team; only rows that were replaced are repeated, once
    for each hour they were valid.
    """
    batch = batch_window_aggregates(archive_posts).select("team", "window_start", "batch_engagement_rate")
    rate, batch_rate = F.col("engagement_rate"), F.coalesce("batch_engagement_rate", F.lit(0.0))
    error = absolute_error(rate, batch_rate)
    compared = (
        only_account_teams(versions, accounts)
        .join(batch, ["team", "window_start"], "left")
        .select(
            "team",
            "refreshed_at",
            "replaced_at",
            F.lit(1).alias("windows"),
            error.isNotNull().cast("int").alias("valid_windows"),
            error.alias("absolute"),
            (error * error).alias("squared"),
            relative_error(rate, batch_rate).alias("relative"),
            F.when(error.isNotNull(), batch_rate).alias("batch"),
        )
    )
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS]
    lasting = compared.where(F.col("replaced_at").isNull()).groupBy("team", "refreshed_at").agg(*totals)
    valid_hours = F.explode(F.sequence("refreshed_at", F.col("replaced_at") - F.expr(HOUR), F.expr(HOUR)))
    passing = (
        compared.where(F.col("replaced_at").isNotNull())
        .withColumn("refreshed_at", valid_hours)
        .groupBy("team", "refreshed_at")
        .agg(*totals)
    )
    newest = refreshes.agg(F.max("refreshed_at")).scalar()
    hours = compared.groupBy("team").agg(F.min("refreshed_at").alias("first")).select(
        "team", F.explode(F.sequence("first", newest, F.expr(HOUR))).alias("refreshed_at")
    )
    until_now = Window.partitionBy("team").orderBy("refreshed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = ["team", "refreshed_at"]
    summed = (
        hours.join(lasting.select(*at, F.struct(*SUMS).alias("lasting")), at, "left")
        .join(passing.select(*at, F.struct(*SUMS).alias("passing")), at, "left")
        .select(
            *at,
            *[
                (F.coalesce(F.sum(f"lasting.{c}").over(until_now), F.lit(0)) + F.coalesce(f"passing.{c}", F.lit(0))).alias(c)
                for c in SUMS
            ],
        )
        .join(refreshes, "refreshed_at", "left_semi")
    )
    mae = F.try_divide("absolute", "valid_windows")
    return summed.select(
        "refreshed_at",
        "team",
        "windows",
        "valid_windows",
        mae.alias("mae"),
        F.greatest(F.sqrt(F.try_divide("squared", "valid_windows")), mae).alias("rmse"),
        F.try_divide("relative", "valid_windows").alias("mape"),
        F.coalesce(F.try_divide("batch", "valid_windows"), F.lit(0.0)).alias("overall_batch_engagement"),
    )
