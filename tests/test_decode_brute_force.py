"""Decoding checked against a plain-Python decoder on the real tables.

The Python side reads each payload with the json module and applies the
decoding rules directly: UTF-8 JSON objects only, fields by name, 32-bit
likes and comments, 64-bit followers, ISO-8601 date and time with optional
fraction and offset.
"""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from postpulse.plans import jobs

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?")


def event_time(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def integer(value, bits):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def text(value):
    return value if isinstance(value, str) else None


def decode(row):
    fields = None
    value = row["value"]
    if value:
        try:
            parsed = json.loads(value.decode("utf-8"))
            fields = parsed if isinstance(parsed, dict) else None
        except (UnicodeDecodeError, ValueError):
            fields = None
    fields = fields or {}
    return (
        row["topic"],
        row["partition"],
        row["offset"],
        event_time(fields.get("timestamp")),
        text(fields.get("post_id")),
        integer(fields.get("likes"), 32),
        integer(fields.get("comments"), 32),
        integer(fields.get("followers"), 64),
        text(fields.get("team")),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, scale):
    folder = str(data_root() / scale)
    expected = sorted(
        (decode(r) for r in pq.read_table(f"{folder}/post_messages.parquet").to_pylist()),
        key=lambda r: (r[0], r[1], r[2]),
    )
    got = sorted(
        (
            (r["topic"], r["partition"], r["offset"], r["event_time"], r["post_id"], r["likes"], r["comments"], r["followers"], r["team"])
            for r in jobs.decode_post_messages(spark, folder).collect()
        ),
        key=lambda r: (r[0], r[1], r[2]),
    )
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:3]
