"""Approximate aggregates against exact brute force on the test tables."""

import math

from postpulse.operators.dimension import only_account_teams
from postpulse.plans import jobs
from pyspark.sql import functions as F


def test_distinct_posts_within_bounds(spark, medium_tables):
    got = {r["team"]: r for r in jobs.approx_distinct_posts(spark, medium_tables).collect()}
    posts = jobs.decode_post_messages(spark, medium_tables).where("event_time IS NOT NULL AND post_id IS NOT NULL")
    accounts = spark.read.parquet(f"{medium_tables}/accounts.parquet")
    exact = {
        r["team"]: (r["posts"], r["distinct"])
        for r in only_account_teams(posts, accounts)
        .groupBy("team")
        .agg(F.count("*").alias("posts"), F.countDistinct("post_id").alias("distinct"))
        .collect()
    }
    assert set(got) == set(exact)
    for team, (n, d) in exact.items():
        assert got[team]["posts"] == n
        est = got[team]["distinct_posts"]
        assert abs(est - d) <= (2 if d < 40 else 0.05 * d)


def test_quantile_ranks(spark, medium_tables):
    got = {r["team"]: r for r in jobs.approx_rate_quantiles(spark, medium_tables).collect()}
    accounts = {r["team"] for r in spark.read.parquet(f"{medium_tables}/accounts.parquet").collect()}
    rates = {}
    for r in jobs.windowed_engagement(spark, medium_tables).collect():
        if r["team"] in accounts and r["engagement_rate"] is not None:
            rates.setdefault(r["team"], []).append(r["engagement_rate"])
    assert set(got) == set(rates)
    for team, values in rates.items():
        values.sort()
        n = len(values)
        assert got[team]["windows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[team][col]]
            assert ranks, "the estimate must be one of the team's rates"
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
