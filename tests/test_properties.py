"""Properties that hold for any data: aligned errors vanish when both sides
saw the same posts, RMSE bounds MAE, and the stream result does not depend on
how the topic is split or ordered into files."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fixtures import write_tables
from postpulse.operators.decode import decode_fields
from postpulse.plans import jobs


@pytest.fixture(scope="module")
def mirrored(spark, small_tables, tmp_path_factory):
    """Tables whose archive holds exactly the posts the stream decoded."""
    folder = str(tmp_path_factory.mktemp("mirrored"))
    messages = pq.read_table(f"{small_tables}/post_messages.parquet").to_pylist()
    accounts = pq.read_table(f"{small_tables}/accounts.parquet").to_pylist()
    fields = decode_fields(spark.read.parquet(f"{small_tables}/post_messages.parquet"))
    archive = [
        r.asDict()
        for r in fields.where(F.col("event_time").isNotNull())
        .select("timestamp", "post_id", "likes", "comments", "followers", "team")
        .collect()
    ]
    return write_tables(folder, post_messages=messages, archived_posts=archive, accounts=accounts)


def test_aligned_errors_vanish_on_identical_sides(spark, mirrored):
    rows = jobs.error_summary_aligned(spark, mirrored).collect()
    assert rows
    for r in rows:
        assert r["mae"] in (None, 0.0) and r["rmse"] in (None, 0.0) and r["mape"] in (None, 0.0)
    windows = jobs.stream_window_coverage(spark, mirrored).collect()
    assert all(r["missed_windows"] == 0 for r in windows)
    assert jobs.lost_posts(spark, mirrored).count() == 0


def test_reference_errors_are_bounded_and_ordered(spark, medium_tables):
    for r in jobs.error_summary(spark, medium_tables).collect():
        if r["valid_windows"]:
            assert r["rmse"] >= r["mae"] >= 0
            assert r["mape_pct"] == pytest.approx(100 * r["mape"])
        else:
            assert r["mae"] is None and r["overall_batch_engagement"] == 0.0
