"""Turning exported profile scrapes and feeds into source-archive posts.

A scrape reads an account's follower count once and then walks its feed,
newest first; only the first N posts (700 by default) of each scrape are
ingested, each stamped with the scrape's team and follower count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import iso_capture_text

FEED_COLUMNS = ("scrape_id", "feed_pos", "shortcode", "likes", "comments", "captured_at")
FEED_KEY = ("scrape_id", "feed_pos")
DEFAULT_CAP = 700


def first_posts(feed: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per scrape, the items at its ``cap`` smallest distinct feed positions.

    Repeated exports of an item (equal on scrape and position) count once.
    ``dense_rank`` gives copies the same rank, and a rank filter lets Spark
    keep only the first ``cap`` positions per scrape in each map partition
    before the shuffle, so a scrape with a huge feed ships a bounded number
    of rows.  The copies are removed afterwards on the already scrape-
    partitioned data.
    """
    order = Window.partitionBy("scrape_id").orderBy("feed_pos")
    ranked = feed.select(*FEED_COLUMNS).withColumn("pos_rank", F.dense_rank().over(order))
    return ranked.where(F.col("pos_rank") <= cap).drop("pos_rank").dropDuplicates(list(FEED_KEY))


def profiles_dimension(profiles: DataFrame) -> DataFrame:
    """What posts take from their scrape's profile."""
    return profiles.select("scrape_id", "username", "team", "followers", "scraped_at")


def attach_follower_snapshot(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each distinct feed item of a known scrape with the scrape's handle,
    team, follower count and start time (items of unknown scrapes drop)."""
    items = feed.select(*FEED_COLUMNS).dropDuplicates(list(FEED_KEY))
    return items.join(profiles_dimension(profiles), "scrape_id").select(
        *FEED_COLUMNS, "username", "team", "followers", "scraped_at"
    )


def ingest_rows(feed: DataFrame, profiles: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Source-archive post records from the first ``cap`` posts per scrape.

    Columns: scrape_id, feed_pos and the six post fields; the post time is
    the capture time as ISO text, the post id the shortcode.
    """
    kept = first_posts(feed, cap).join(
        profiles_dimension(profiles).select("scrape_id", "team", "followers"), "scrape_id"
    )
    return kept.select(
        "scrape_id",
        "feed_pos",
        iso_capture_text(F.col("captured_at")).alias("timestamp"),
        F.col("shortcode").alias("post_id"),
        "likes",
        "comments",
        "followers",
        "team",
    )


def orphan_feed_items(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Scrapes present in the feed export but missing from the profiles, with
    their distinct item count and capture time range."""
    # An anti join ignores repeats on its right side, so the scrape ids need
    # no de-duplication before the join.
    known = profiles.select("scrape_id")
    orphans = feed.join(known, "scrape_id", "left_anti")
    per_item = orphans.groupBy("scrape_id", "feed_pos").agg(
        F.min("captured_at").alias("first_captured"), F.max("captured_at").alias("last_captured")
    )
    return per_item.groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.min("first_captured").alias("first_captured"),
        F.max("last_captured").alias("last_captured"),
    )


def scrape_engagement(feed: DataFrame, profiles: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per profile scrape: posts it ingests, their interactions, and
    100 * interactions / followers (NULL unless followers is above 0)."""
    per_scrape = first_posts(feed, cap).groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("posts"),
        (
            F.coalesce(F.sum(F.col("likes").cast("long")), F.lit(0))
            + F.coalesce(F.sum(F.col("comments").cast("long")), F.lit(0))
        ).alias("interactions"),
    )
    joined = profiles.select("scrape_id", "username", "team", "followers").join(
        per_scrape, "scrape_id", "left"
    )
    posts = F.coalesce(F.col("posts"), F.lit(0)).cast("long")
    interactions = F.coalesce(F.col("interactions"), F.lit(0)).cast("long")
    rate = F.when(F.col("followers") > 0, F.lit(100) * interactions / F.col("followers"))
    return joined.select(
        "scrape_id",
        "username",
        "team",
        posts.alias("posts"),
        interactions.alias("interactions"),
        rate.alias("engagement_rate"),
    )
