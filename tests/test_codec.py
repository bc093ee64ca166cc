"""Decoding and encoding of post messages, including malformed input."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import message, write_tables
from postpulse.functions.codec import decode_payload, encode_post, parse_event_time
from postpulse.operators.decode import decode_messages, rejected_messages
from postpulse.plans import jobs
from postpulse.schema import MESSAGE

RECEIVED = dt.datetime(2024, 5, 1, 13, 0)
GOOD = {"timestamp": "2024-05-01T12:00:00", "post_id": "p", "likes": 1, "comments": 2, "followers": 10, "team": "T"}


def decode_one(spark, value: bytes | None):
    df = spark.createDataFrame([(value, "t", 0, 0)], "value binary, topic string, partition int, offset long")
    df = df.withColumn("timestamp", F.lit(RECEIVED).cast("timestamp"))
    return decode_messages(df).collect()[0].asDict()


def with_fields(**fields) -> bytes:
    import json

    payload = dict(GOOD)
    payload.update(fields)
    return json.dumps(payload).encode()


# The payloads below are made up for the test: truncated, empty, missing,
# invalid UTF-8 and non-object JSON messages.
@pytest.mark.parametrize("value", [b"{oops", b"", None, b'{"timestamp"\xff\xfe: "2024-05-01T12:00:00"}', b"[1, 2]", b'"text"'])
def test_unusable_payload_gives_null_fields(spark, value):
    row = decode_one(spark, value)
    assert all(row[k] is None for k in ("event_time", "post_id", "likes", "comments", "followers", "team"))
    assert row["topic"] == "t" and row["received_at"] is not None


def test_bad_counts_are_null_on_their_own(spark):
    row = decode_one(spark, with_fields(likes="12.3k"))
    assert row["likes"] is None and row["comments"] == 2 and row["team"] == "T"
    row = decode_one(spark, with_fields(likes=3000000000))
    assert row["likes"] is None and row["followers"] == 10
    row = decode_one(spark, with_fields(likes=2147483647, comments=None))
    assert row["likes"] == 2147483647 and row["comments"] is None


def test_unknown_fields_and_text_kept_exactly(spark):
    row = decode_one(spark, with_fields(source="app", caption="café \U0001f600", team="vmr "))
    assert row["team"] == "vmr " and row["post_id"] == "p"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-05-01T12:00:00", dt.datetime(2024, 5, 1, 12, 0)),
        ("2024-05-01 12:00:00.250000", dt.datetime(2024, 5, 1, 12, 0, 0, 250000)),
        ("2024-05-01T12:00:00+02:00", dt.datetime(2024, 5, 1, 10, 0)),
        ("2024-05-01T12:00:00.5-01:30", dt.datetime(2024, 5, 1, 13, 30, 0, 500000)),
        ("x", None),
        ("", None),
        ("2024-05-01", None),
        ("2024-05-01T25:00:00", None),
    ],
)
def test_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_event_time(F.col("s")).alias("t")).collect()[0]["t"]
    assert got == expected


def test_rejection_reasons(spark, scratch):
    # deliberately broken messages, made up for the test
    rows = [
        message(None, "a", 0, RECEIVED),
        message(b"", "a", 1, RECEIVED),
        message(b"{oops", "a", 2, RECEIVED),
        message(b'{"timestamp"\xff: 1}', "a", 3, RECEIVED),
        message(with_fields(timestamp="x"), "a", 4, RECEIVED),
        message(with_fields(timestamp=None), "a", 5, RECEIVED),
        message(b'{"post_id": "p"}', "a", 6, RECEIVED),
        message(with_fields(), "a", 7, RECEIVED),
        message(with_fields(likes="bad"), "a", 8, RECEIVED),
    ]
    folder = write_tables(scratch, post_messages=rows)
    got = {r["offset"]: (r["reason"], r["raw_text"]) for r in jobs.undecodable_messages(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        0: "no_payload",
        1: "no_payload",
        2: "bad_json",
        3: "bad_json",
        4: "bad_time",
        5: "bad_time",
        6: "bad_time",
    }
    assert got[0][1] is None and got[1][1] == "" and got[3][1] == '{"timestamp"�: 1}'


def test_wide_interactions_do_not_wrap(spark, scratch):
    rows = [message(with_fields(likes=2147483647, comments=1), "a", 0, RECEIVED)]
    folder = write_tables(scratch, post_messages=rows)
    got = jobs.windowed_engagement(spark, folder).collect()[0]
    assert got["interactions"] == 2147483648


def test_duplicates_count_twice_and_rate_can_exceed_100(spark, scratch):
    once = with_fields(likes=20, comments=10, followers=10)
    folder = write_tables(scratch, post_messages=[message(once, "a", 0, RECEIVED), message(once, "a", 1, RECEIVED)])
    got = jobs.windowed_engagement(spark, folder).collect()[0]
    assert got["interactions"] == 60 and got["engagement_rate"] == pytest.approx(600.0)


def test_no_posts_gives_empty_results_with_schema(spark, scratch):
    folder = write_tables(scratch)
    for job in (jobs.windowed_engagement, jobs.window_comparison, jobs.error_summary):
        df = job(spark, folder)
        assert df.count() == 0 and len(df.columns) > 2


posts = st.fixed_dictionaries(
    {
        "timestamp": st.one_of(st.none(), st.text(max_size=30)),
        "post_id": st.one_of(st.none(), st.text(max_size=20)),
        "likes": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        "comments": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        "followers": st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
        "team": st.one_of(st.none(), st.text(max_size=12)),
    }
)


@settings(max_examples=25, deadline=None)
@given(st.lists(posts, min_size=1, max_size=8))
def test_encode_then_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "timestamp string, post_id string, likes int, comments int, followers long, team string")
    encoded = df.select("*", encode_post().alias("json"))
    back = encoded.select("*", decode_payload(F.col("json").cast("binary")).alias("d")).collect()
    for r in back:
        for field in ("timestamp", "post_id", "likes", "comments", "followers", "team"):
            assert r["d"][field] == r[field]


def test_message_schema_is_fixed():
    assert [f.name for f in MESSAGE.fields] == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert rejected_messages is not None


# Payloads made up for the test, deliberately malformed but for the last two.
STRICT = [
    ('{"team":"A"} x', "bad_json"),
    ('{"team":"A"}{"team":"B"}', "bad_json"),
    ('{"team":"A"}}', "bad_json"),
    ('{"team":"A"},{"team":"B"}', "bad_json"),
    ("{'team':'A'}", "bad_json"),
    ('{"team":"A\tB"}', "bad_json"),
    ('[{"team":"A"}]', "bad_json"),
    ("null", "bad_json"),
    # Made up to look like what the decoder puts after a payload.
    ('{"team":"A"},{"__end":1}]', "bad_json"),
    ('{"team":"A"},{"__end":null}]', "bad_json"),
    ('{"team":"A","followers":NaN}', "bad_json"),
    ('{"timestamp":"2024-05-01T12:00:00\\n","team":"A"}', "bad_time"),
    ('{"likes":"12k","comments":3,"team":"A"}', "bad_time"),
]


def test_only_whole_json_objects_decode(spark):
    from postpulse.functions.codec import reject_reason

    rows = spark.createDataFrame(STRICT, "text string, want string").withColumn("value", F.col("text").cast("binary"))
    rows = rows.select("text", "want", decode_payload(F.col("value")).alias("post"), reject_reason(F.col("value")).alias("reason"))
    for row in rows.withColumn("time", parse_event_time(F.col("post.timestamp"))).collect():
        assert row.reason == row.want and row.time is None, row.text
        assert (row.post is None) == (row.want == "bad_json"), row.text
    assert row.post["likes"] is None and row.post["comments"] == 3
