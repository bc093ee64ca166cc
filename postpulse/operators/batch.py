"""Batch engagement over archive posts: ranges, intervals and whole-archive
totals per team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.rates import batch_interactions_sum, batch_rate
from postpulse.functions.text import parse_bound


def posts_in_range(archive_posts: DataFrame, team: str, start: str, end: str) -> DataFrame:
    """Archive rows of ``team`` whose time cut to whole seconds lies between
    ``start`` and ``end`` ('yyyy-MM-dd HH:mm:ss'), both included.

    The inclusive whole-second test is written as the plain half-open range
    ``start <= t < end + 1 s`` so it stays a simple comparison.
    """
    lo = parse_bound(F.lit(start))
    hi = parse_bound(F.lit(end)) + F.expr("INTERVAL 1 SECOND")
    picked = archive_posts.where(
        (F.col("team") == F.lit(team)) & (F.col("event_time") >= lo) & (F.col("event_time") < hi)
    )
    if "event_date" in archive_posts.columns:
        # On the partitioned archive the same range bounds the event date,
        # which prunes every other day's folders before any file is opened.
        picked = picked.where(F.col("event_date").between(F.to_date(lo), F.to_date(hi)))
    return picked


def interval_engagement(archive_posts: DataFrame, team: str, start: str, end: str) -> DataFrame:
    """Exactly one row: the batch rate of ``team``'s posts in the inclusive
    range (0 when no post matches)."""
    picked = posts_in_range(archive_posts, team, start, end)
    totals = picked.agg(
        F.count(F.lit(1)).alias("posts"),
        batch_interactions_sum(F.col("likes"), F.col("comments")).alias("interactions"),
        F.avg("followers").alias("average_followers"),
    )
    return totals.select(
        F.lit(team).alias("team"),
        "posts",
        "interactions",
        "average_followers",
        batch_rate(F.col("interactions"), F.col("average_followers")).alias(
            "batch_engagement_rate"
        ),
    )


def team_totals(archive_posts: DataFrame) -> DataFrame:
    """Whole-archive batch engagement per exact team value (NULL included),
    over rows with an event time."""
    totals = (
        archive_posts.where(F.col("event_time").isNotNull())
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            batch_interactions_sum(F.col("likes"), F.col("comments")).alias("interactions"),
            F.avg("followers").alias("average_followers"),
        )
    )
    return totals.withColumn(
        "engagement_rate", batch_rate(F.col("interactions"), F.col("average_followers"))
    )


def account_ranking(totals: DataFrame, accounts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by whole-archive engagement rate (ties by team
    code), with their display names."""
    names = accounts.select("team", "display_name")
    order = (F.col("engagement_rate").desc(), F.col("team").asc())
    # orderBy + limit plans as a per-partition top-k merged on one task, so
    # only ``top`` rows per partition ever move; the rank is then numbered
    # over those few rows.
    best = totals.join(names, "team").orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "team", "display_name", "posts", "engagement_rate"
    )
