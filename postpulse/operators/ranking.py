"""Per-account views of the streamed windows: peaks, spikes, quantiles,
invalid windows and distinct post counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import parse_bound
from postpulse.operators.dimension import only_account_teams


def peak_windows(windows: DataFrame, accounts: DataFrame, top: int = 3) -> DataFrame:
    """Each account's ``top`` highest-rate windows (ties to the earlier start).

    The rank filter lets Spark apply the limit per group on the map side
    before the shuffle, so even a team with most of the windows ships only
    ``top`` rows per partition.
    """
    rated = only_account_teams(windows, accounts).where(F.col("engagement_rate").isNotNull())
    order = Window.partitionBy("team").orderBy(
        F.col("engagement_rate").desc(), F.col("window_start").asc()
    )
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "team",
        F.col("rank").cast("int").alias("rank"),
        "window_start",
        "window_end",
        "interactions",
        "engagement_rate",
    )


def rate_quantiles(windows: DataFrame, accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each account's window rate.

    ``percentile_approx`` returns actual rates whose rank is within
    ``n / accuracy`` of the exact one, from mergeable per-partition sketches.
    """
    rated = only_account_teams(windows, accounts).where(F.col("engagement_rate").isNotNull())
    return rated.groupBy("team").agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx("engagement_rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("engagement_rate", 0.95, accuracy).alias("p95"),
    )


def invalid_rate_windows(windows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account windows that error metrics leave out (rate NULL or not above 0),
    with the first reason that applies."""
    rate = F.col("engagement_rate")
    followers = F.col("average_followers")
    reason = (
        F.when(followers.isNull() | (followers == 0), F.lit("no_followers"))
        .when(F.col("interactions").isNull(), F.lit("no_interactions"))
        .when(rate < 0, F.lit("negative_rate"))
        .when(rate == 0, F.lit("zero_rate"))
    )
    picked = only_account_teams(windows, accounts).where(rate.isNull() | (rate <= 0))
    return picked.select(
        "team",
        "window_start",
        "window_end",
        "interactions",
        "average_followers",
        reason.alias("reason"),
    )


def distinct_post_estimate(posts: DataFrame, accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account: posts streamed and an HyperLogLog++ estimate of distinct
    post ids (relative standard error ``rsd``)."""
    counted = posts.where(F.col("event_time").isNotNull() & F.col("post_id").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("post_id", rsd).alias("distinct_posts"),
    )
    return only_account_teams(counted, accounts)


def rate_spikes(
    windows: DataFrame, accounts: DataFrame, factor: float = 3.0, look_back: int = 3600, min_windows: int = 10
) -> DataFrame:
    """Account windows whose rate is above ``factor`` times the mean rate of
    the team's windows that start up to ``look_back`` seconds earlier, if
    there are at least ``min_windows`` of those.  Only rates above 0 count.

    Windows are compared within stretches of ``look_back`` seconds, each with
    a copy of the stretch before it, so a busy team's history is shared among
    tasks.
    """
    start = F.unix_timestamp(parse_bound(F.col("window_start")))
    stretch = F.floor(F.col("start") / F.lit(look_back))
    copies = F.explode(
        F.array(
            F.struct(stretch.alias("stretch"), F.lit(True).alias("own")),
            F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("own")),
        )
    )
    rated = only_account_teams(windows, accounts).where("engagement_rate > 0").withColumn("start", start)
    before = Window.partitionBy("team", "copy.stretch").orderBy("start").rangeBetween(-look_back, -1)
    levels = rated.withColumn("copy", copies).select(
        "team",
        "window_start",
        "window_end",
        "engagement_rate",
        F.count("engagement_rate").over(before).alias("baseline_windows"),
        F.avg("engagement_rate").over(before).alias("baseline_rate"),
        "copy.own",
    )
    alert = (F.col("baseline_windows") >= min_windows) & (F.col("engagement_rate") > factor * F.col("baseline_rate"))
    return levels.where(F.col("own") & alert).drop("own")
