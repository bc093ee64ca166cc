"""Batch engagement for whole tables of intervals.

Matches, campaigns or half-times have any length and overlap, so they fit no
window.  Comparing each with the posts in it would be a range join.  Instead the
posts of a team are summed up to every second that is the edge of an interval;
an interval's sums are those at its end less those at its start, found by
equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.rates import batch_rate

# What a rate is made of, per second; followers need more than 64 bits in all.
MEASURES = {
    "posts": "count(1)",
    "interactions": "sum(coalesce(cast(likes AS long), 0) + coalesce(cast(comments AS long), 0))",
    "followers": "cast(coalesce(sum(cast(followers AS decimal(19,0))), 0) AS decimal(38,0))",
    "counted": "count(followers)",
}
DAY = 86_400


def sums_before(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """What each team had posted before each of the ``edges`` (``team``, ``at``: a
    second since 1970).

    Sums run within a team's day and then over its days, so no task holds more
    than one day of a team, at most a row a second.
    """
    timed = posts.where(F.col("event_time").isNotNull() & F.col("team").isNotNull())
    seconds = timed.groupBy("team", F.unix_seconds("event_time").alias("at")).agg(
        *[F.expr(measure).alias(name) for name, measure in MEASURES.items()]
    )
    empty = [F.lit(0).cast(seconds.schema[name].dataType).alias(name) for name in MEASURES]
    marked = edges.distinct().select("team", "at", *empty, F.lit(True).alias("edge"))
    steps = seconds.withColumn("edge", F.lit(False)).unionByName(marked)
    totals = [F.sum(name).cast(seconds.schema[name].dataType).alias(name) for name in MEASURES]
    steps = steps.groupBy("team", F.floor(F.col("at") / DAY).alias("day"), "at").agg(*totals, F.max("edge").alias("edge"))

    days = steps.groupBy("team", "day").agg(*totals)
    earlier_days = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("team", "day", *[F.sum(name).over(earlier_days).alias(f"{name}_by_day") for name in MEASURES])
    earlier = Window.partitionBy("team", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    within = steps.select("team", "day", "at", "edge", *[F.sum(name).over(earlier).alias(name) for name in MEASURES])
    zero = F.lit(0)
    return within.where("edge").join(days, ["team", "day"]).select(
        "team", "at", *[(F.coalesce(name, zero) + F.coalesce(f"{name}_by_day", zero)).alias(name) for name in MEASURES]
    )


def interval_rates(intervals: DataFrame, posts: DataFrame) -> DataFrame:
    """``intervals`` with the ``posts``, ``interactions``, ``average_followers`` and
    ``batch_engagement_rate`` of their team in that time.

    ``intervals`` has ``team``, ``interval_start`` and ``interval_end`` (timestamps,
    whole seconds, both included) and any other columns; each row is answered by
    itself, also if it repeats another.  ``posts`` has an ``event_time``.  Without
    posts, without a team, or with its end before its start an interval has no
    posts and a rate of 0.  A column named like a result is replaced.
    """
    results = ("posts", "interactions", "average_followers", "batch_engagement_rate")
    kept = [c for c in intervals.columns if c not in results]
    first = F.unix_seconds("interval_start")
    past = F.greatest(first, F.unix_seconds("interval_end") + 1)
    edges = intervals.select("team", first.alias("at")).union(intervals.select("team", past)).where("team IS NOT NULL AND at IS NOT NULL")
    sums = sums_before(posts, edges)

    def at(side: str) -> DataFrame:
        return sums.select(F.col("team").alias(f"{side}_team"), F.col("at").alias(f"{side}_at"), F.struct(*MEASURES).alias(side))

    asked = intervals.select(*kept, first.alias("_first"), past.alias("_past"))
    met = asked.join(at("start"), (F.col("team") == F.col("start_team")) & (F.col("_first") == F.col("start_at")), "left")
    met = met.join(at("end"), (F.col("team") == F.col("end_team")) & (F.col("_past") == F.col("end_at")), "left")
    part = {name: F.coalesce(F.col(f"end.{name}") - F.col(f"start.{name}"), F.lit(0)) for name in MEASURES}
    found = met.select(
        *kept,
        part["posts"].cast("long").alias("posts"),
        part["interactions"].cast("long").alias("interactions"),
        F.try_divide(part["followers"].cast("double"), part["counted"]).alias("average_followers"),
    )
    return found.withColumn("batch_engagement_rate", batch_rate(F.col("interactions"), F.col("average_followers")))
