"""Engagement windows in which every real post counts once.

The stream repeats, loses and mislabels posts; the archive has its own gaps.
Together they hold nearly every post, so copies from both sides are merged
into one post each before windows are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.rates import post_interactions, stream_rate
from postpulse.functions.text import bound_text
from postpulse.operators.dimension import normalized_team
from postpulse.operators.windows import tumbling, window_aggregates

COPY_FIELDS = ("event_time", "post_id", "likes", "comments", "followers", "team")


def post_copies(stream_posts: DataFrame, archive_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Copies of posts from both sides (``side``) with the ``account`` each
    belongs to: the account with exactly the copy's team, else the one whose
    code the team equals without outer white space and in upper case."""
    copies = stream_posts.select(F.lit("stream").alias("side"), *COPY_FIELDS).unionByName(
        archive_posts.select(F.lit("archive").alias("side"), *COPY_FIELDS)
    )
    exact = accounts.select(F.col("team").alias("exact"))
    alike = accounts.select(F.col("team").alias("alike"))
    return (
        copies.join(exact, F.col("team") == F.col("exact"), "left")
        .join(alike, F.when(F.col("exact").isNull(), normalized_team(F.col("team"))) == F.col("alike"), "left")
        .select("side", *COPY_FIELDS, F.coalesce("exact", "alike").alias("account"))
    )


def left_out(copies: DataFrame) -> DataFrame:
    """Copies that no window can count, with the reason ('no_event_time' or
    'unknown_team')."""
    reason = F.when(F.col("event_time").isNull(), "no_event_time").when(F.col("account").isNull(), "unknown_team")
    return copies.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("account")


def merged_posts(copies: DataFrame) -> DataFrame:
    """One post per account, event time and post id, with the greatest likes,
    comments and followers that any copy has."""
    counted = copies.where(F.col("event_time").isNotNull() & F.col("account").isNotNull())
    return counted.groupBy(F.col("account").alias("team"), "event_time", "post_id").agg(
        *[F.max(c).alias(c) for c in ("likes", "comments", "followers")]
    )


def corrected_windows(posts: DataFrame, stream_posts: DataFrame, duration: int = 15) -> DataFrame:
    """Windows over merged posts, with the rate the stream alone published."""
    corrected = posts.groupBy("team", tumbling(F.col("event_time"), duration).alias("window")).agg(
        F.count("*").alias("posts"),
        F.sum(post_interactions(F.col("likes"), F.col("comments"))).alias("interactions"),
        F.avg("followers").alias("average_followers"),
    )
    published = window_aggregates(stream_posts, duration).select(
        "team", "window", stream_rate(F.col("interactions"), F.col("average_followers")).alias("published_rate")
    )
    return corrected.join(published, ["team", "window"], "left").select(
        "team",
        bound_text(F.col("window.start")).alias("window_start"),
        bound_text(F.col("window.end")).alias("window_end"),
        "posts",
        "interactions",
        "average_followers",
        stream_rate(F.col("interactions"), F.col("average_followers")).alias("engagement_rate"),
        "published_rate",
    )
