"""Engagement per team per event-time window: the flagship aggregation.

One transform serves batch and streaming: posts are grouped by a tumbling,
epoch-aligned window ``[start, start + duration)`` and a key (the payload's
team by default).  Sums and means aggregate partially on the map side, so a
hot team costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.rates import post_interactions, stream_rate
from postpulse.functions.text import bound_text

RESULT_COLUMNS = (
    "team",
    "window_start",
    "window_end",
    "interactions",
    "average_followers",
    "engagement_rate",
)


def duration_text(duration: int | str) -> str:
    """'15 seconds' for 15; strings pass through."""
    return f"{duration} seconds" if isinstance(duration, int) else duration


def tumbling(time_col: str | Column, duration: int | str) -> Column:
    """The epoch-aligned tumbling window of each row's time."""
    return F.window(time_col, duration_text(duration))


def window_aggregates(
    posts: DataFrame,
    duration: int | str = 15,
    key: str = "team",
    time_col: str = "event_time",
) -> DataFrame:
    """Columns: ``key``, ``window`` (struct of start and end timestamps),
    ``interactions`` and ``average_followers``.

    Rows with a NULL time fall in no window.  A NULL key is a group of its
    own, and repeated rows count each time.
    """
    return (
        posts.where(F.col(time_col).isNotNull())
        .groupBy(F.col(key), tumbling(F.col(time_col), duration).alias("window"))
        .agg(
            F.sum(post_interactions(F.col("likes"), F.col("comments"))).alias("interactions"),
            F.avg("followers").alias("average_followers"),
        )
    )


def window_sums(posts: DataFrame, duration: int | str = 15) -> DataFrame:
    """Per team and window ``start``, sums that can be added to those of other posts.

    The sums of several sets of posts add up to the sums of all of them; see
    :func:`summed_windows`.  Rows count as in :func:`window_aggregates`.
    """
    return (
        posts.where(F.col("event_time").isNotNull())
        .groupBy("team", tumbling(F.col("event_time"), duration).start.alias("start"))
        .agg(
            F.sum(post_interactions(F.col("likes"), F.col("comments"))).alias("interactions"),
            F.sum(F.col("followers").cast("double")).alias("followers"),
            F.count("followers").alias("counted"),
        )
    )


def added_sums(sums: DataFrame) -> DataFrame:
    """One row per team and window from several sets of :func:`window_sums`."""
    return sums.groupBy("team", "start").agg(*[F.sum(c).alias(c) for c in ("interactions", "followers", "counted")])


def summed_windows(sums: DataFrame, duration: int = 15) -> DataFrame:
    """Window results from one row of :func:`window_sums` per team and window."""
    end = F.col("start") + F.expr(f"INTERVAL {duration} SECONDS")
    return as_results(
        sums.select(
            "team",
            F.struct("start", end.alias("end")).alias("window"),
            "interactions",
            F.try_divide("followers", "counted").alias("average_followers"),
        )
    )


def as_results(aggregates: DataFrame, key: str = "team") -> DataFrame:
    """Window aggregates as published results: bounds as UTC text and the
    stream rate."""
    return aggregates.select(
        F.col(key).alias("team"),
        bound_text(F.col("window.start")).alias("window_start"),
        bound_text(F.col("window.end")).alias("window_end"),
        F.col("interactions"),
        F.col("average_followers"),
        stream_rate(F.col("interactions"), F.col("average_followers")).alias("engagement_rate"),
    )


def engagement_windows(
    posts: DataFrame,
    duration: int | str = 15,
    key: str = "team",
    time_col: str = "event_time",
) -> DataFrame:
    """Engagement rate per ``key`` per tumbling window of ``duration``."""
    return as_results(window_aggregates(posts, duration, key, time_col), key)


def rate_series(windows: DataFrame, team: str) -> DataFrame:
    """One team's windows (exact team match), in window order."""
    return (
        windows.where(F.col("team") == F.lit(team))
        .select("window_start", "window_end", "engagement_rate")
        .orderBy("window_start")
    )
