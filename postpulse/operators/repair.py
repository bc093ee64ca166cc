"""Mend stored window results where the streaming job was down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import parse_bound
from postpulse.operators.windows import RESULT_COLUMNS, duration_text, engagement_windows


def repair_windows(stored: DataFrame, archive_posts: DataFrame, begin: str, end: str, duration: int = 15) -> DataFrame:
    """``stored`` results with the windows that an outage from ``begin`` to ``end``
    ('yyyy-MM-dd HH:mm:ss', ``end`` excluded) touched taken from the archive.

    ``source`` says where a row is from, ``stream`` or ``archive``.  A touched
    window that the archive lacks keeps its stored row, and all other windows
    stay as they are.  Repairing a result again changes nothing.  A NULL team is
    a team of its own.
    """
    step = F.expr(f"INTERVAL {duration_text(duration)}")
    first, past = parse_bound(F.lit(begin)) - step, parse_bound(F.lit(end)) + step
    near = archive_posts.where((F.col("event_time") >= first) & (F.col("event_time") < past))
    if "event_date" in archive_posts.columns:
        # Other days' folders are never opened.
        near = near.where(F.col("event_date").between(F.to_date(first), F.to_date(past)))
    touched = (F.col("window_start") < F.lit(end)) & (F.col("window_end") > F.lit(begin))
    fresh = engagement_windows(near, duration).where(touched).withColumn("source", F.lit("archive"))
    if "source" not in stored.columns:
        stored = stored.withColumn("source", F.lit("stream"))
    found = fresh.select(F.col("team").alias("_team"), F.col("window_start").alias("_start"))
    same = F.col("team").eqNullSafe(F.col("_team")) & (F.col("window_start") == F.col("_start"))
    columns = [*RESULT_COLUMNS, "source"]
    return stored.join(found, same, "left_anti").select(*columns).unionByName(fresh.select(*columns))
