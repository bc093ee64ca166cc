"""Scrape ingest checked against a brute-force version on rows built here,
with repeated exports, gaps in feed positions and missing profiles."""

import datetime as dt

import pytest

from fixtures import write_tables
from postpulse.plans import jobs

T0 = dt.datetime(2024, 5, 1, 9, 0)


def item(scrape, pos, likes=1, comments=1, micros=0):
    return {
        "scrape_id": scrape,
        "feed_pos": pos,
        "shortcode": f"s{scrape}p{pos}",
        "likes": likes,
        "comments": comments,
        "captured_at": T0 + dt.timedelta(seconds=pos, microseconds=micros),
        "caption": None,
    }


@pytest.fixture(scope="module")
def feed_tables(tmp_path_factory):
    # feed items and scrape profiles made up for the test
    feed = [item(1, p) for p in range(0, 12)] + [item(1, 3), item(1, 5)]  # copies
    feed += [item(2, p, likes=None) for p in (0, 2, 4, 6, 8)]  # gaps, NULL likes
    feed += [item(3, p, micros=250000) for p in range(3)]  # no profile row
    feed += [item(4, 0, comments=None, micros=1)]
    profiles = [
        {"scrape_id": 1, "username": "@Acct", "team": "AAA", "followers": 1000, "scraped_at": T0},
        {"scrape_id": 2, "username": "b", "team": None, "followers": 0, "scraped_at": T0},
        {"scrape_id": 4, "username": "c", "team": "CCC", "followers": None, "scraped_at": T0},
        {"scrape_id": 5, "username": "d", "team": "DDD", "followers": 50, "scraped_at": T0},
    ]
    folder = str(tmp_path_factory.mktemp("feed"))
    return write_tables(folder, feed_items=feed, profile_scrapes=profiles), feed, profiles


def brute_first(feed, cap):
    rows = {}
    for r in feed:
        rows[(r["scrape_id"], r["feed_pos"])] = r
    kept = []
    for scrape in {k[0] for k in rows}:
        positions = sorted(p for s, p in rows if s == scrape)[:cap]
        kept += [rows[(scrape, p)] for p in positions]
    return sorted((r["scrape_id"], r["feed_pos"], r["shortcode"]) for r in kept)


@pytest.mark.parametrize("cap", [1, 3, 5, 700])
def test_first_posts_matches_brute_force(spark, feed_tables, cap):
    folder, feed, _ = feed_tables
    got = jobs.first_posts_per_scrape(spark, folder, cap=cap).collect()
    assert sorted((r["scrape_id"], r["feed_pos"], r["shortcode"]) for r in got) == brute_first(feed, cap)


def test_ingest_rows_and_side_tables(spark, feed_tables, scratch):
    folder, feed, _ = feed_tables
    got = {(r["scrape_id"], r["feed_pos"]): r for r in jobs.profile_ingest(spark, folder, out=scratch, batch_id=4).collect()}
    assert {k[0] for k in got} == {1, 2, 4}
    assert len(got) == 12 + 5 + 1
    assert got[(1, 0)]["timestamp"] == "2024-05-01T09:00:00"
    assert got[(4, 0)]["timestamp"] == "2024-05-01T09:00:00.000001"
    assert got[(2, 2)]["team"] is None and got[(2, 2)]["likes"] is None
    archive = jobs.source_archive(spark, f"{scratch}/source_archive").read()
    assert archive.columns == ["timestamp", "post_id", "likes", "comments", "followers", "team"]
    assert archive.count() == len(got)
    orphans = spark.read.parquet(f"{scratch}/runs/*/orphan_feed_items").collect()
    assert [(r["scrape_id"], r["items"]) for r in orphans] == [(3, 3)]
    # rerunning the same batch changes nothing
    again = jobs.profile_ingest(spark, folder, out=scratch, batch_id=4)
    assert again.count() == len(got)
    assert jobs.source_archive(spark, f"{scratch}/source_archive").read().count() == len(got)
    # a new run adds its posts
    jobs.profile_ingest(spark, folder, out=scratch)
    assert jobs.source_archive(spark, f"{scratch}/source_archive").read().count() == 2 * len(got)


def test_snapshot_orphans_and_rates(spark, feed_tables):
    folder, _, _ = feed_tables
    snap = jobs.attach_follower_snapshot(spark, folder).collect()
    assert len(snap) == 18 and {r["username"] for r in snap} == {"@Acct", "b", "c"}
    orphans = jobs.orphan_feed_items(spark, folder).collect()
    assert [(r["scrape_id"], r["items"], r["first_captured"]) for r in orphans] == [
        (3, 3, T0 + dt.timedelta(microseconds=250000))
    ]
    rates = {r["scrape_id"]: r for r in jobs.scrape_engagement_rate(spark, folder).collect()}
    assert rates[1]["posts"] == 12 and rates[1]["interactions"] == 24
    assert rates[1]["engagement_rate"] == pytest.approx(2.4)
    assert rates[2]["interactions"] == 5 and rates[2]["engagement_rate"] is None
    assert rates[4]["engagement_rate"] is None
    assert rates[5]["posts"] == 0 and rates[5]["interactions"] == 0 and rates[5]["engagement_rate"] == 0.0
