"""SQL over the registered views gives the DataFrame jobs' results."""

import datetime as dt

import pytest

from fixtures import message, write_tables
from oracle import differences, spark_rows
from postpulse.plans import jobs
from postpulse.plans.views import register_views

WINDOWS_SQL = """
SELECT team,
       date_format(window.start, 'yyyy-MM-dd HH:mm:ss') AS window_start,
       date_format(window.end, 'yyyy-MM-dd HH:mm:ss') AS window_end,
       interactions, average_followers,
       try_divide(100 * interactions, average_followers) AS engagement_rate
FROM (
  SELECT team, window(event_time, '15 seconds') AS window,
         sum(CAST(likes AS BIGINT) + comments) AS interactions,
         avg(followers) AS average_followers
  FROM posts WHERE event_time IS NOT NULL
  GROUP BY team, window(event_time, '15 seconds')
)
"""


def test_sql_over_views_matches_job(spark, small_tables):
    names = register_views(spark, small_tables)
    assert {"posts", "archive", "accounts", "post_messages"} <= set(names)
    left, right = differences(spark_rows(spark.sql(WINDOWS_SQL)), spark_rows(jobs.windowed_engagement(spark, small_tables)))
    assert not left and not right


def test_redelivery_inflation(spark, scratch):
    # messages made up for the test: one payload delivered three times
    at = dt.datetime(2024, 5, 1, 12, 0, 5)
    twice = {"timestamp": "2024-05-01T12:00:00", "post_id": "a", "likes": 10, "comments": 0, "followers": 5, "team": "T"}
    once = {"timestamp": "2024-05-01T12:00:01", "post_id": "b", "likes": 5, "comments": 5, "followers": 5, "team": "T"}
    rows = [message(twice, "t", 0, at), message(twice, "t", 1, at), message(twice, "t", 2, at), message(once, "t", 3, at)]
    accounts = [{"team": "T", "username": "t", "display_name": None, "topic_partitions": 1}]
    folder = write_tables(scratch, post_messages=rows, accounts=accounts)
    got = jobs.redelivery_inflation(spark, folder).collect()[0]
    assert (got["deliveries"], got["redeliveries"]) == (4, 2)
    assert (got["interactions"], got["distinct_interactions"]) == (40, 20)
    assert got["inflation_pct"] == pytest.approx(100.0)
