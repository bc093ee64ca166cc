"""Batch-keyed tables and the archive built on them."""

from pyspark.sql import types as T
from postpulse.sources.ledger import BatchLedger

ROW = T.StructType([T.StructField("team", T.StringType()), T.StructField("n", T.LongType())])
POSTS = "timestamp string, post_id string, likes int, comments int, followers long, team string"


def test_write_once_per_batch(spark, scratch):
    ledger = BatchLedger(spark, scratch, ROW, partition_by=("team",))
    assert ledger.next_batch_id() == 0 and ledger.read().count() == 0
    assert ledger.write(spark.createDataFrame([("A", 1), ("B", 2)], ROW), 0)
    assert not ledger.write(spark.createDataFrame([("A", 100)], ROW), 0)
    assert ledger.write(spark.createDataFrame([("A", 3)], ROW), 1)
    assert sorted(tuple(r) for r in ledger.read().collect()) == [("A", 1), ("A", 3), ("B", 2)]
    assert [tuple(r) for r in ledger.read_latest().collect()] == [("A", 3)]
    assert ledger.next_batch_id() == 2


def test_uncommitted_attempt_is_invisible(spark, scratch):
    ledger = BatchLedger(spark, scratch, ROW)
    ledger.write(spark.createDataFrame([("A", 1)], ROW), 0)
    # rows of an attempt that never committed (a crashed write)
    spark.createDataFrame([("Z", 9, 1, "dead")], "team string, n long, batch_id long, attempt string").write.mode(
        "append"
    ).partitionBy("batch_id", "attempt").parquet(ledger.data_path)
    assert [tuple(r) for r in ledger.read().collect()] == [("A", 1)]


def test_catalog_tables_are_conformed(spark, small_tables):
    from postpulse.sources.tables import read_catalog_table, read_table

    # a catalog copy whose types drifted (counts stored as text)
    drifted = read_table(spark, small_tables, "archived_posts").selectExpr(
        "team", "cast(likes as string) as likes", "comments", "followers", "post_id", "timestamp"
    )
    drifted.createOrReplaceTempView("archived_posts_catalog")
    got = read_catalog_table(spark, "archived_posts_catalog", "archived_posts")
    assert got.schema == read_table(spark, small_tables, "archived_posts").schema
    assert got.exceptAll(read_table(spark, small_tables, "archived_posts")).count() == 0
    drifted.limit(1).selectExpr("*", "'x1' AS bad").drop("likes").withColumnRenamed(
        "bad", "likes"
    ).createOrReplaceTempView("bad_counts")
    assert read_catalog_table(spark, "bad_counts", "archived_posts").first()["likes"] is None


def test_writers_share_a_ledger_without_losing_batches(spark, scratch):
    ledger = BatchLedger(spark, scratch, ROW)
    one = lambda n: spark.createDataFrame([("A", n)], ROW)
    assert ledger.write(one(1), 0, writer="stream") and ledger.write(one(2)) and ledger.write(one(3), 1, writer="stream")
    assert not ledger.write(one(9), 1, writer="stream") and ledger.write(one(4), 1, writer="other")
    assert sorted(r["n"] for r in ledger.read().collect()) == [1, 2, 3, 4]


def test_appending_job_writes_few_files_for_many_teams(spark, scratch):
    from postpulse.plans import jobs

    for table in ("archived_posts", "source_posts"):
        spark.range(300).selectExpr(
            "'2024-05-01T12:00:00' timestamp", "string(id) post_id", "1 likes", "1 comments", "10L followers", "string(id) team"
        ).write.parquet(f"{scratch}/{table}.parquet")
    found = jobs.archive_append(spark, scratch, f"{scratch}/archive")
    assert found.count() == 600 and len(found.inputFiles()) <= 40


def test_new_runs_append_and_retries_do_not(spark, small_tables, scratch):
    from postpulse.plans import jobs

    source = spark.read.parquet(f"{small_tables}/source_posts.parquet").count()
    first = jobs.archive_append(spark, small_tables, f"{scratch}/a", batch_id=7).count()
    assert jobs.archive_append(spark, small_tables, f"{scratch}/a", batch_id=7).count() == first
    assert jobs.archive_append(spark, small_tables, f"{scratch}/a").count() == first + source
