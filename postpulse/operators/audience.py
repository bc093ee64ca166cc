"""How accounts and hashtags do, from exported profile scrapes and feeds."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.ingest import DEFAULT_CAP, scrape_engagement

# A run of letters, combining marks, decimal digits and underscores after '#'.
HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def account_trend(feed: DataFrame, profiles: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per profile scrape: followers and engagement rate beside those of the
    account's previous scrape.

    Scrapes belong to one account if their usernames are equal without a
    leading '@' and in lower case.  Ties in time are ordered by scrape id.
    """
    rates = scrape_engagement(feed, profiles, cap).select("scrape_id", "engagement_rate")
    scrapes = profiles.select(
        "scrape_id", ascii_lower(F.regexp_replace("username", "^@", "")).alias("handle"), "scraped_at", "followers"
    )
    in_time = Window.partitionBy("handle").orderBy("scraped_at", "scrape_id")
    return scrapes.join(rates, "scrape_id").select(
        "scrape_id",
        "handle",
        "scraped_at",
        "followers",
        (F.col("followers") - F.lag("followers").over(in_time)).alias("follower_change"),
        "engagement_rate",
        F.lag("engagement_rate").over(in_time).alias("previous_engagement_rate"),
    )


def hashtag_engagement(feed: DataFrame) -> DataFrame:
    """Per hashtag: posts that carry it and their mean engagement relative to
    the average post of the same scrape (1 means like the average).

    Posts lack neither likes nor comments, and identical rows count once.
    Posts are summed per scrape and hashtag before they meet the scrape's
    mean, and captions are reduced to a digest and their hashtags before the
    shuffle that finds identical rows.
    """
    tags = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("caption")), F.lit(HASHTAG), F.lit(1)))
    posts = (
        feed.where(F.col("likes").isNotNull() & F.col("comments").isNotNull())
        .select(
            *[c for c in feed.columns if c != "caption"],
            F.sha2("caption", 256).alias("caption_digest"),
            F.coalesce(tags, F.array().cast("array<string>")).alias("hashtags"),
        )
        .distinct()
        .select("scrape_id", "hashtags", (F.col("likes").cast("long") + F.col("comments")).alias("interactions"))
    )
    means = posts.groupBy("scrape_id").agg(F.avg("interactions").alias("mean")).where("mean > 0")
    tagged = (
        posts.select("scrape_id", F.explode("hashtags").alias("hashtag"), "interactions")
        .groupBy("scrape_id", "hashtag")
        .agg(F.count("*").alias("posts"), F.sum("interactions").alias("interactions"))
    )
    return (
        tagged.join(means, "scrape_id")
        .groupBy("hashtag")
        .agg(F.sum("posts").alias("posts"), F.sum(F.col("interactions") / F.col("mean")).alias("relative"))
        .select("hashtag", "posts", (F.col("relative") / F.col("posts")).alias("relative_engagement"))
    )
