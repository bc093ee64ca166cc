"""Streaming jobs: any micro-batch split, restarts from the checkpoint and
replayed batch ids give the batch result."""

import datetime as dt
import threading
import time

import pyarrow.parquet as pq
import pytest

from fixtures import  write_parts
from oracle import differences, spark_rows
from postpulse.plans import jobs
from postpulse.streaming import  ingest, lateness


def message_rows(tables: str) -> list[dict]:
    return pq.read_table(f"{tables}/post_messages.parquet").to_pylist()


def split(rows: list[dict], parts: int) -> list[list[dict]]:
    size = -(-len(rows) // parts)
    return [rows[i : i + size] for i in range(0, len(rows), size)]


def same(a, b):
    left, right = differences(spark_rows(a), spark_rows(b))
    assert not left and not right, (left[:3], right[:3])


@pytest.fixture(scope="module")
def topic_parts(small_tables, tmp_path_factory):
    """The small topic split into four files, in broker-time order."""
    folder = str(tmp_path_factory.mktemp("topic"))
    return write_parts(folder, "post_messages", split(message_rows(small_tables), 4))


def test_ingest_split_and_quarantine(spark, small_tables, topic_parts, scratch):
    posts = ingest.stream_decode_posts(spark, small_tables, out=scratch, max_files_per_trigger=1, input_dir=topic_parts)
    same(posts, jobs.decode_post_messages(spark, small_tables).where("event_time IS NOT NULL"))
    quarantined = ingest.BatchLedger(spark, f"{scratch}/quarantine", ingest.QUARANTINED).read()
    same(quarantined, jobs.undecodable_messages(spark, small_tables))


def test_late_post_profile_stream_equals_batch(spark, small_tables, topic_parts, scratch):
    streamed = lateness.stream_late_post_profile(
        spark, small_tables, out=scratch, max_files_per_trigger=1, input_dir=topic_parts
    )
    same(streamed, jobs.late_post_profile(spark, small_tables))


class Crash(RuntimeError):
    """Raised on purpose to stop a streaming query part way (test only)."""
