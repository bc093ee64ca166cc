"""Windows and the reference-mode comparison against plain-Python brute
force on random posts (NULL counts, zero and negative followers, odd team
spellings, times on window edges)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import message, post, write_tables
from postpulse.plans import jobs

BASE = dt.datetime(2024, 5, 1, 12, 0, 0)
TEAMS = ["A", "B", "a", "A ", None]
posts = st.lists(
    st.tuples(
        st.sampled_from(TEAMS),
        # microseconds after BASE, dense near window edges
        st.one_of(st.integers(0, 60_000_000), st.sampled_from([0, 999_999, 1_000_000, 14_999_999, 15_000_000, 15_999_999, 16_000_000])),
        st.one_of(st.none(), st.integers(0, 1000)),
        st.one_of(st.none(), st.integers(0, 100)),
        st.one_of(st.none(), st.sampled_from([0, -1, 10, 500, 12345])),
    ),
    min_size=1,
    max_size=25,
)


def text_time(micros):
    t = BASE + dt.timedelta(microseconds=micros)
    return t.isoformat()


def start_of(micros, duration=15):
    return (BASE + dt.timedelta(seconds=(micros // 1_000_000) // duration * duration)).strftime("%Y-%m-%d %H:%M:%S")


def brute_windows(rows):
    groups = {}
    for team, micros, likes, comments, followers in rows:
        groups.setdefault((team, start_of(micros)), []).append((likes, comments, followers))
    out = {}
    for key, items in groups.items():
        terms = [l + c for l, c, _ in items if l is not None and c is not None]
        interactions = sum(terms) if terms else None
        fs = [f for _, _, f in items if f is not None]
        avg = sum(fs) / len(fs) if fs else None
        rate = None if interactions is None or avg is None or avg == 0 else 100 * interactions / avg
        out[key] = (interactions, avg, rate)
    return out


def brute_comparison(rows, accounts):
    out = {}
    for (team, ws), (_, _, rate) in brute_windows(rows).items():
        if team not in accounts:
            continue
        s = dt.datetime.strptime(ws, "%Y-%m-%d %H:%M:%S")
        e = s + dt.timedelta(seconds=15)
        picked = [
            (l, c, f)
            for t, m, l, c, f in rows
            if t == team and s <= (BASE + dt.timedelta(microseconds=m)).replace(microsecond=0) <= e
        ]
        inter = sum(l for l, _, _ in picked if l is not None) + sum(c for _, c, _ in picked if c is not None)
        fs = [f for _, _, f in picked if f is not None]
        avg = sum(fs) / len(fs) if fs else None
        batch = 100 * inter / avg if avg is not None and avg > 0 else 0.0
        abs_err = abs(rate - batch) if rate is not None and rate > 0 else None
        out[(team, ws)] = (rate, batch, abs_err)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts)
def test_windows_and_comparison(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("random"))
    received = BASE + dt.timedelta(hours=1)
    messages = [
        message(
            {"timestamp": text_time(m), "post_id": f"p{i}", "likes": l, "comments": c, "followers": f, "team": t},
            "topic",
            i,
            received,
        )
        for i, (t, m, l, c, f) in enumerate(rows)
    ]
    archive = [post(text_time(m), f"p{i}", l, c, f, t) for i, (t, m, l, c, f) in enumerate(rows)]
    accounts = [{"team": "A", "username": "topic", "display_name": None, "topic_partitions": 1},
                {"team": "B", "username": "other", "display_name": None, "topic_partitions": 1}]
    write_tables(folder, post_messages=messages, archived_posts=archive, accounts=accounts)

    got = {(r["team"], r["window_start"]): r for r in jobs.windowed_engagement(spark, folder).collect()}
    want = brute_windows(rows)
    assert set(got) == set(want)
    for key, (interactions, avg, rate) in want.items():
        r = got[key]
        assert r["interactions"] == interactions
        assert close(r["average_followers"], avg) and close(r["engagement_rate"], rate)

    got = {(r["team"], r["window_start"]): r for r in jobs.window_comparison(spark, folder).collect()}
    want = brute_comparison(rows, {"A", "B"})
    assert set(got) == set(want)
    for key, (rate, batch, abs_err) in want.items():
        r = got[key]
        assert close(r["engagement_rate"], rate)
        assert close(r["batch_engagement_rate"], batch)
        assert close(r["absolute_error"], abs_err)
