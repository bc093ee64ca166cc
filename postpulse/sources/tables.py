"""Batch scans of the engine's tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.codec import parse_event_time
from postpulse.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet reader because the
    scan is a plain ``spark.read`` that Catalyst can see through.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of table ``name`` in declared order and types, from a source
    whose own types may differ (a catalog table, a database).  A value that
    does not fit its declared type becomes NULL instead of failing the job."""
    schema = TABLE_SCHEMAS[name]
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Table ``name`` from a catalog (metastore) table or view ``table``,
    conformed to the declared schema; catalog partitions still prune."""
    return conform(spark.table(table), name)


def read_jdbc_table(
    spark: SparkSession, url: str, dbtable: str, name: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Table ``name`` from a database over JDBC (the driver jar must be on
    the classpath), conformed to the declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), name)


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from the post's timestamp text (NULL when it
    does not parse); no row is dropped."""
    return posts.withColumn("event_time", parse_event_time(F.col("timestamp")))


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered archive with its six columns plus the parsed event time."""
    return with_event_time(read_table(spark, tables_dir, "archived_posts"))
