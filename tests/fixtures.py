"""Small hand-built tables written as Parquet for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MESSAGE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)
POST = pa.schema(
    [
        ("timestamp", pa.string()),
        ("post_id", pa.string()),
        ("likes", pa.int32()),
        ("comments", pa.int32()),
        ("followers", pa.int64()),
        ("team", pa.string()),
    ]
)
ACCOUNT = pa.schema(
    [("team", pa.string()), ("username", pa.string()), ("display_name", pa.string()), ("topic_partitions", pa.int32())]
)
PROFILE = pa.schema(
    [
        ("scrape_id", pa.int64()),
        ("username", pa.string()),
        ("team", pa.string()),
        ("followers", pa.int64()),
        ("scraped_at", pa.timestamp("us")),
    ]
)
FEED = pa.schema(
    [
        ("scrape_id", pa.int64()),
        ("feed_pos", pa.int64()),
        ("shortcode", pa.string()),
        ("likes", pa.int32()),
        ("comments", pa.int32()),
        ("captured_at", pa.timestamp("us")),
        ("caption", pa.string()),
    ]
)
SCHEMAS = {
    "post_messages": MESSAGE,
    "archived_posts": POST,
    "source_posts": POST,
    "accounts": ACCOUNT,
    "profile_scrapes": PROFILE,
    "feed_items": FEED,
}
EMPTY = {name: [] for name in SCHEMAS}


def write_tables(folder: str, **tables: list[dict]) -> str:
    """Write each named table (a list of row dicts) as <name>.parquet; tables
    not given are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")
    return folder


def write_parts(folder: str, name: str, parts: list[list[dict]]) -> str:
    """Write one table as several files in ``folder`` (one per part), in
    order, for streams read a file per micro-batch."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(parts):
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS[name]), f"{folder}/part-{i:05d}.parquet")
    return folder


def message(payload, topic: str, offset: int, received: dt.datetime, partition: int = 0) -> dict:
    """A topic message; ``payload`` is a dict (encoded as JSON), bytes or None."""
    if isinstance(payload, dict):
        value = json.dumps(payload).encode("utf-8")
    else:
        value = payload
    return {
        "key": None,
        "value": value,
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": received.replace(tzinfo=dt.timezone.utc),
        "timestampType": 0,
    }


def post(ts: str, post_id: str, likes, comments, followers, team) -> dict:
    return {"timestamp": ts, "post_id": post_id, "likes": likes, "comments": comments, "followers": followers, "team": team}


def write_part(folder: str, name: str, rows: list[dict], index: int) -> str:
    """Add one more file to a folder written by :func:`write_parts`."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    path = f"{folder}/part-{index:05d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS[name]), path)
    return path
