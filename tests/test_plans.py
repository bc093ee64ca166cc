"""Physical plans: no Python in the hot path, no Cartesian or nested-loop
joins, filters and pruning reach the scan, top-k limits before shuffles."""

import pytest

from postpulse.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.window_comparison,
        jobs.window_comparison_aligned,
        jobs.error_summary,
        jobs.lost_posts,
        jobs.missed_windows,
        jobs.topic_windowed_engagement,
        jobs.unmapped_team_posts,
        jobs.profile_ingest,
    ],
)
def test_no_python_or_nested_loops(spark, small_tables, scratch, job):
    kwargs = {"out": scratch} if job is jobs.profile_ingest else {}
    text = plan(job(spark, small_tables, **kwargs))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_payload_parsed_once(spark, small_tables):
    text = plan(jobs.window_comparison(spark, small_tables))
    assert text.count("from_json") == 1


def test_scan_pruning_and_pushdown(spark, small_tables):
    text = plan(jobs.team_dataset_scan(spark, small_tables))
    assert "PushedFilters: [IsNotNull(team), EqualTo(team,DNR)]" in text
    text = plan(jobs.windowed_engagement(spark, small_tables))
    assert "ReadSchema: struct<value:binary>" in text


def test_top_k_limits_before_shuffle(spark, small_tables):
    text = plan(jobs.first_posts_per_scrape(spark, small_tables))
    assert "WindowGroupLimit" in text and "Partial" in text
    text = plan(jobs.peak_windows(spark, small_tables))
    assert "WindowGroupLimit" in text


def test_ranking_takes_top_rows_only(spark, small_tables):
    text = plan(jobs.account_engagement_ranking(spark, small_tables))
    assert "TakeOrderedAndProject" in text or "limit=10" in text.replace(" ", "")


@pytest.mark.parametrize(
    "job", [jobs.windowed_engagement, jobs.team_engagement_totals, jobs.lost_posts, jobs.late_post_profile]
)
def test_aggregates_combine_before_the_shuffle(spark, small_tables, job):
    lines = plan(job(spark, small_tables)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    # every shuffle is fed by a map-side (partial) aggregate, never by raw rows
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1], lines[i : i + 2]


def test_comparison_join_reuses_the_aggregate_partitioning(spark, small_tables):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    # the account list is below the limit, the posts are not
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan(jobs.window_comparison(spark, small_tables)).splitlines()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    assert len(joins) == 1
    # only the stream and batch aggregates shuffle, neither feeding the join
    # directly (the account list is broadcast)
    assert sum("Exchange hashpartitioning" in line for line in lines) == 2
    # the join's inputs are sorted straight from the final aggregates; no
    # exchange sits between a sort and its aggregate
    sorts = [i for i, line in enumerate(lines) if " Sort [" in line]
    assert sorts and all("Exchange" not in lines[i + 1] for i in sorts), [lines[i + 1] for i in sorts]
