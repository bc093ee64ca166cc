"""Streaming windows kept as sums in a table: late posts, folds, restarts and repeats."""

import datetime as dt

import pytest

from fixtures import message, write_part, write_parts
from oracle import differences, spark_rows
from postpulse.operators.windows import added_sums, window_sums
from postpulse.plans import jobs
from postpulse.streaming.stored_windows import fold_days, stream_windowed_engagement_stored, sums_ledger, with_day
from test_streaming import message_rows, split


def post(time: str, likes: int | None, followers: int | None, offset: int) -> dict:
    """A made-up message."""
    payload = {"timestamp": time, "post_id": "p", "likes": likes, "comments": 1, "followers": followers, "team": "T"}
    return message(payload, "t", offset, dt.datetime(2024, 5, 9, 15, 0))


@pytest.mark.parametrize("fold_every", [1, 3, 100])
def test_any_split_and_fold_equals_batch(spark, small_tables, tmp_path, fold_every):
    topic = write_parts(str(tmp_path / "topic"), "post_messages", split(message_rows(small_tables), 4))
    stored = stream_windowed_engagement_stored(
        spark, small_tables, out=str(tmp_path / "out"), max_files_per_trigger=1, input_dir=topic, fold_every=fold_every
    )
    left, right = differences(spark_rows(stored), spark_rows(jobs.windowed_engagement(spark, small_tables)))
    assert not left and not right, (left[:3], right[:3])


def test_late_posts_after_a_restart_join_their_folded_window(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    write_parts(topic, "post_messages", [[post("2024-05-01T12:00:01", 9, 100, 0)], [post("2024-05-08T12:00:00", None, 50, 1)]])
    run = lambda: stream_windowed_engagement_stored(spark, "", out=out, max_files_per_trigger=1, input_dir=topic, fold_every=1)
    assert run().count() == 2
    write_part(topic, "post_messages", [post("2024-05-01T12:00:14", 19, 300, 2), post("", 1, 1, 3)], 2)
    rows = {r.window_start: (r.interactions, r.average_followers, r.engagement_rate) for r in run().collect()}
    assert rows == {"2024-05-01 12:00:00": (30, 200.0, 15.0), "2024-05-08 12:00:00": (None, 50.0, None)}


def test_folds_leave_one_row_a_window_and_other_days_alone(spark, tmp_path):
    ledger = sums_ledger(spark, str(tmp_path / "sums"))

    def add(day: int, batch_id: int) -> None:
        rows = [("T", dt.datetime(2024, 5, day, 12, 0, s), 1, 1, 10) for s in (1, 2, 20)]
        posts = spark.createDataFrame(rows, "team string, event_time timestamp, likes int, comments int, followers long")
        ledger.write(with_day(window_sums(posts)), batch_id, writer="stream")

    add(1, 0)
    add(1, 1)
    add(2, 2)
    assert ledger.read().count() == 6
    assert fold_days(ledger, 2) == ["2024-05-01", "2024-05-02"]
    assert ledger.read().count() == 4
    add(1, 3)
    add(1, 3)
    assert ledger.read().count() == 6
    assert fold_days(ledger, 3) == ["2024-05-01"]
    assert fold_days(ledger, 3) == []
    sums = sorted((r.day, r.start.second, r.interactions, r.counted) for r in ledger.read().collect())
    assert sums == [("2024-05-01", 0, 12, 6), ("2024-05-01", 15, 6, 3), ("2024-05-02", 0, 4, 2), ("2024-05-02", 15, 2, 1)]
    assert added_sums(ledger.read()).count() == 4
