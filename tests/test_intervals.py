"""Rates of many overlapping intervals, against brute force on made-up posts."""

import datetime as dt

import numpy as np

from postpulse.operators.intervals import interval_rates

BEGIN = dt.datetime(2024, 5, 1, 22, 0, tzinfo=dt.timezone.utc)
POSTS = "team string, likes int, comments int, followers long, event_time timestamp"
INTERVALS = "n int, team string, interval_start timestamp, interval_end timestamp, posts string"


def brute_force(posts, team, start, end):
    own = [p for p in posts if team is not None and p[0] == team and p[4] is not None and start <= p[4] < end + dt.timedelta(seconds=1)]
    followers = [p[3] for p in own if p[3] is not None]
    total = sum((p[1] or 0) + (p[2] or 0) for p in own)
    mean = sum(followers) / len(followers) if followers else None
    return len(own), total, mean, 100 * total / mean if mean and mean > 0 else 0.0


def test_intervals_match_brute_force(spark):
    draw = np.random.default_rng(6)
    maybe = lambda value: None if draw.random() < 0.05 else value
    at = lambda most: BEGIN + dt.timedelta(milliseconds=int(draw.integers(0, most * 1000)))
    teams = ["BIG", "BIG", "BIG", "S", None]
    posts = [
        (teams[draw.integers(5)], maybe(int(draw.integers(2**31))), maybe(int(draw.integers(99))), maybe(int(draw.integers(-5, 10**9))), maybe(at(200_000)))
        for _ in range(3000)
    ]
    posts += posts[:50]
    intervals = []
    for n in range(2000):
        start = at(200_000).replace(microsecond=0)
        intervals.append((n, [*teams, "none"][draw.integers(6)], start, start + dt.timedelta(seconds=int(draw.integers(-3, 90_000) ** draw.choice([0, 1]))), "x"))
    intervals.append(intervals[0])
    found = interval_rates(spark.createDataFrame(intervals, INTERVALS), spark.createDataFrame(posts, POSTS)).collect()
    assert len(found) == len(intervals)
    expected = {n: brute_force(posts, team, start, end) for n, team, start, end, _ in intervals}
    assert sum(e[0] > 0 for e in expected.values()) > 500
    for row in found:
        posts_in, total, mean, rate = expected[row.n]
        assert (row.posts, row.interactions) == (posts_in, total)
        assert (row.average_followers is None) == (mean is None)
        if mean is not None:
            assert np.isclose(row.average_followers, mean, rtol=1e-12)
        assert np.isclose(row.batch_engagement_rate, rate, rtol=1e-12)


def test_no_posts_or_no_intervals(spark):
    posts, intervals = spark.createDataFrame([], POSTS), spark.createDataFrame([(1, "T", BEGIN, BEGIN, "x")], INTERVALS)
    row = interval_rates(intervals, posts).collect()[0]
    assert (row.posts, row.interactions, row.average_followers, row.batch_engagement_rate) == (0, 0, None, 0.0)
    assert interval_rates(intervals.limit(0), posts).collect() == []
