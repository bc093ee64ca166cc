"""Merged posts, hourly refreshes, spikes and the full run on small rows."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from fixtures import message, post, write_tables
from oracle import differences, spark_rows
from postpulse.operators import ranking, refreshes
from postpulse.plans import jobs

ACCOUNTS = [{"team": "AAA", "username": "club", "display_name": "Club", "topic_partitions": 1}]
NOON = dt.datetime(2024, 1, 1, 12)


def same(a, b):
    left, right = differences(spark_rows(a), spark_rows(b))
    assert not left and not right, (left[:3], right[:3])


def test_each_post_counts_once_with_its_greatest_values(spark, scratch):
    at = "2024-01-01T12:00:01"
    sent = [post(at, "p", 4, 1, 100, "AAA"), post(at, "p", 4, 1, 100, "AAA"), post("soon", "q", 1, 1, 1, "AAA")]
    folder = write_tables(
        f"{scratch}/tables",
        accounts=ACCOUNTS,
        post_messages=[message(p, "club", i, NOON) for i, p in enumerate(sent)],
        archived_posts=[post(at, "p", 9, None, None, " aaa "), post(at, "r", 5, 5, 100, "aaa"), post(at, "s", 1, 1, 1, "BBB")],
    )
    found = jobs.corrected_engagement(spark, folder, out=f"{scratch}/out")
    assert spark_rows(found) == [("AAA", "2024-01-01 12:00:00", "2024-01-01 12:00:15", 2, 20, 100.0, 20.0, 10.0)]
    left_out = spark.read.parquet(f"{scratch}/out/left_out").select("side", "post_id", "reason")
    assert sorted(spark_rows(left_out)) == [("archive", "s", "unknown_team"), ("stream", "q", "no_event_time")]


def test_spike_needs_enough_windows_within_the_hour(spark):
    def window(minute, rate):
        start = NOON + dt.timedelta(minutes=minute)
        return ("AAA", f"{start:%Y-%m-%d %H:%M:%S}", f"{start + dt.timedelta(seconds=15):%Y-%m-%d %H:%M:%S}", rate)

    rows = [window(0, 1.0), window(30, 2.0), window(60, 4.6), window(61, 9.0), window(62, 0.0), window(200, 99.0)]
    windows = spark.createDataFrame(rows, "team string, window_start string, window_end string, engagement_rate double")
    accounts = spark.createDataFrame([("AAA",)], "team string")
    found = ranking.rate_spikes(windows, accounts, factor=2.5, min_windows=2)
    # At 13:01 the window of 12:00 is out of reach: the level is 3.3.
    assert sorted(spark_rows(found)) == [(*window(60, 4.6), 2, 1.5), (*window(61, 9.0), 2, 3.3)]


def test_posts_are_aggregated_before_they_meet_accounts(spark, small_tables):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for job in (jobs.late_post_profile, jobs.approx_distinct_posts, jobs.redelivery_inflation):
            plan = job(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
            assert plan.index("Join") < plan.index("Aggregate"), plan
    finally:
        spark.conf.set(limit, before)
