"""Encoding and publishing source posts: decoding what was sent returns the
posts unchanged, and only posts whose team names an account are sent."""

from pyspark.sql import functions as F

from postpulse.functions.codec import decode_payload
from postpulse.plans import jobs
from postpulse.schema import POST_FIELDS


def test_encoded_value_decodes_to_the_row(spark, small_tables):
    encoded = jobs.encode_posts(spark, small_tables)
    assert encoded.columns == [*POST_FIELDS, "value"]
    back = encoded.select("*", decode_payload(F.col("value").cast("binary")).alias("d"))
    mismatched = back.where(
        " OR ".join(f"NOT (d.{c} <=> {c})" for c in POST_FIELDS)
    ).count()
    assert mismatched == 0
    assert encoded.count() == spark.read.parquet(f"{small_tables}/source_posts.parquet").count()


def test_published_messages_match_routed_sources(spark, small_tables, scratch):
    published = jobs.publish_posts(spark, small_tables, out=scratch)
    source = spark.read.parquet(f"{small_tables}/source_posts.parquet")
    accounts = spark.read.parquet(f"{small_tables}/accounts.parquet")
    expected = source.join(accounts.select("team", F.col("username").alias("topic")), "team")
    assert published.count() == expected.count()
    decoded = published.select("topic", decode_payload(F.col("value").cast("binary")).alias("d"))
    got = sorted((r["topic"], r["d"]["post_id"], r["d"]["timestamp"]) for r in decoded.collect())
    want = sorted((r["topic"], r["post_id"], r["timestamp"]) for r in expected.collect())
    assert got == want
    # one folder per topic under the offline topic location
    topics = {r["topic"] for r in spark.read.parquet(f"{scratch}/data").select("topic").distinct().collect()}
    assert topics == {r["topic"] for r in expected.select("topic").distinct().collect()}
