"""Temporary views for analysts who prefer ``spark.sql``.

Each table of a folder becomes a view under its own name, plus two derived
views: ``posts`` (every topic message decoded, with ``event_time``) and
``archive`` (the delivered archive with ``event_time``).  Queries over the
views plan exactly like the DataFrame jobs, filters and pruning included.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from postpulse.operators.decode import decode_messages
from postpulse.schema import TABLE_SCHEMAS
from postpulse.session import configure
from postpulse.sources.tables import read_table, with_event_time


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the tables and the derived views; returns their names."""
    configure(spark)
    names = []
    for name in TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    decode_messages(read_table(spark, tables_dir, "post_messages")).createOrReplaceTempView("posts")
    with_event_time(read_table(spark, tables_dir, "archived_posts")).createOrReplaceTempView("archive")
    return names + ["posts", "archive"]
