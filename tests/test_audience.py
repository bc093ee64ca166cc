"""Account trends and hashtags on a few rows worked out by hand."""

import datetime as dt

from fixtures import write_tables
from oracle import spark_rows
from postpulse.plans import jobs


def scrape(scrape_id, username, followers, day):
    return {
        "scrape_id": scrape_id,
        "username": username,
        "team": "AAA",
        "followers": followers,
        "scraped_at": dt.datetime(2024, 1, day),
    }


def item(scrape_id, pos, likes, comments, caption=None):
    return {
        "scrape_id": scrape_id,
        "feed_pos": pos,
        "shortcode": f"p{scrape_id}-{pos}",
        "likes": likes,
        "comments": comments,
        "captured_at": dt.datetime(2024, 1, 1),
        "caption": caption,
    }


def test_trend_follows_an_account_through_its_handles(spark, scratch):
    profiles = [scrape(1, "@Club", 100, 1), scrape(3, "club", None, 2), scrape(2, "CLUB", 200, 2), scrape(4, "@@club", 5, 1)]
    feed = [item(1, 1, 10, None), item(2, 1, 30, 10), item(9, 1, 1, 1)]
    folder = write_tables(scratch, profile_scrapes=profiles, feed_items=feed)
    rows = {r.scrape_id: r for r in jobs.account_trend(spark, folder).collect()}
    found = {k: (r.handle, r.follower_change, r.engagement_rate, r.previous_engagement_rate) for k, r in rows.items()}
    assert found == {
        1: ("club", None, 10.0, None),
        2: ("club", 100, 20.0, 10.0),
        3: ("club", None, None, 20.0),
        4: ("@club", None, 0.0, None),
    }


def test_hashtags_are_measured_against_their_scrape(spark, scratch):
    feed = [
        item(1, 1, 10, 0, "win#Été #été #Win_1!"),
        item(1, 1, 10, 0, "win#Été #été #Win_1!"),
        item(1, 2, 30, 0, None),
        item(1, 3, None, 5, "#lost"),
        item(2, 1, 0, 0, "#win_1"),
        item(3, 1, 3, 4, "# #win_1 #"),
    ]
    folder = write_tables(scratch, feed_items=feed)
    assert sorted(spark_rows(jobs.hashtag_engagement(spark, folder))) == [("win_1", 2, 0.75), ("Été", 1, 0.5), ("été", 1, 0.5)]


def test_empty_tables_give_no_rows(spark, scratch):
    folder = write_tables(scratch)
    for job in (jobs.account_trend, jobs.hashtag_engagement, jobs.corrected_engagement, jobs.refresh_error_history):
        assert job(spark, folder).collect() == []
