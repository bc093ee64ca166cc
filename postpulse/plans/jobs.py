"""Named batch jobs over a folder of tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), plus its own parameters, and returns a
DataFrame; nothing is collected.  Jobs that must also write (a quarantine
table, topic folders, the archive) write under a fresh folder of the
session's checkpoint location, or under ``out`` when one is given, and
return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators import (
    audience,
    batch,
    correction,
    decode,
    delivery,
    ingest,
    publish,
    ranking,
    reconcile,
    refreshes,
)
from postpulse.operators.windows import as_results, engagement_windows, rate_series, window_aggregates
from postpulse.schema import POST, POST_FIELDS
from postpulse.session import configure, run_dir
from postpulse.sources import topics as topic_io
from postpulse.sources.archive import PostArchive
from postpulse.sources.ledger import BatchLedger
from postpulse.sources.tables import archive_scan as scan_archive
from postpulse.sources.tables import read_table

DEFAULT_TEAM = "VMR"
DEFAULT_RANGE = ("2024-05-01 12:00:00", "2024-05-01 12:00:15")
DEFAULT_INTERVAL = ("2024-05-01 12:00:00", "2024-05-01 12:01:00")
DEFAULT_FEED_TEAMS = ("VMR", "KSA", "DNR")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, name)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "post_messages")


def _stream_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_messages(_messages(spark, tables_dir))


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_archive(configure(spark), tables_dir)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to a new table at ``path`` and read back."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "accounts")


# --- decoding and windows -------------------------------------------------


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message as a typed post (NULL fields when undecodable)."""
    return _stream_posts(spark, tables_dir)


def undecodable_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Messages no window can count, with the reason; written to a
    quarantine table and returned from it."""
    rejected = decode.rejected_messages(_messages(spark, tables_dir))
    target = out or run_dir(spark, "quarantine")
    return _stored(rejected, target)


def windowed_engagement(spark: SparkSession, tables_dir: str, duration: int = 15) -> DataFrame:
    """Engagement rate per payload team per tumbling window of the stream."""
    return engagement_windows(_stream_posts(spark, tables_dir), duration)


def minute_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate per team per one-minute window of the stream."""
    return windowed_engagement(spark, tables_dir, duration=60)


def hourly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate per team per one-hour window of the stream."""
    return windowed_engagement(spark, tables_dir, duration=3600)


def archive_windowed_engagement(spark: SparkSession, tables_dir: str, duration: int = 15) -> DataFrame:
    """The stream's window rates recomputed from the delivered archive."""
    return engagement_windows(_archive(spark, tables_dir), duration)


def topic_windowed_engagement(spark: SparkSession, tables_dir: str, duration: int = 15) -> DataFrame:
    """Window rates keyed by the team owning the topic a message arrived on.

    Posts are aggregated per (topic, window) first; only those aggregates are
    mapped to the owning team (one account per topic).
    """
    per_topic = window_aggregates(_stream_posts(spark, tables_dir), duration, key="topic")
    owners = _accounts(spark, tables_dir).select(F.col("username").alias("topic"), "team")
    keyed = per_topic.join(owners, "topic")
    return as_results(keyed, key="team")


def team_rate_series(spark: SparkSession, tables_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """One team's streamed rate series in window order."""
    return rate_series(windowed_engagement(spark, tables_dir), team)


# --- archive scans and batch rates ---------------------------------------


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered archive with its declared schema and parsed event time."""
    return _archive(spark, tables_dir)


def posts_in_range(
    spark: SparkSession,
    tables_dir: str,
    team: str = DEFAULT_TEAM,
    start: str = DEFAULT_RANGE[0],
    end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    """One team's archived posts in an inclusive whole-second range."""
    picked = batch.posts_in_range(_archive(spark, tables_dir), team, start, end)
    return picked.select("post_id", "timestamp", "likes", "comments", "followers")


def interval_engagement(
    spark: SparkSession,
    tables_dir: str,
    team: str = DEFAULT_TEAM,
    start: str = DEFAULT_INTERVAL[0],
    end: str = DEFAULT_INTERVAL[1],
) -> DataFrame:
    """Batch rate of one team's archived posts over an inclusive interval."""
    return batch.interval_engagement(_archive(spark, tables_dir), team, start, end)


def team_engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-archive batch engagement per team value."""
    return batch.team_totals(_archive(spark, tables_dir)).select(
        "team", "posts", "interactions", "average_followers", "engagement_rate"
    )


def account_engagement_ranking(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The accounts with the highest whole-archive engagement rate."""
    totals = batch.team_totals(_archive(spark, tables_dir))
    return batch.account_ranking(totals, _accounts(spark, tables_dir), top)


def team_dataset_scan(spark: SparkSession, tables_dir: str, team: str = "DNR") -> DataFrame:
    """A team's archived posts, resolved through the account mapping.

    The team filter reaches the Parquet scan, and the mapping side is at most
    one row (team codes are unique), so it is broadcast.
    """
    account = _accounts(spark, tables_dir).where(F.col("team") == F.lit(team))
    rows = _table(spark, tables_dir, "archived_posts").where(F.col("team") == F.lit(team))
    return rows.join(F.broadcast(account.select("team", "username", "display_name")), "team").select(
        *POST_FIELDS, "username", "display_name"
    )


# --- reconciliation -------------------------------------------------------


def batch_window_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every streamed account window with its reference-mode batch rate."""
    rated = reconcile.rate_posts(
        _stream_posts(spark, tables_dir), _archive(spark, tables_dir), _accounts(spark, tables_dir)
    )
    return rated.select("team", "window_start", "window_end", "batch_engagement_rate")


def window_comparison(spark: SparkSession, tables_dir: str, mode: str = "reference") -> DataFrame:
    """Stream-versus-batch comparison per team and streamed window."""
    return reconcile.compare_posts(
        _stream_posts(spark, tables_dir),
        _archive(spark, tables_dir),
        _accounts(spark, tables_dir),
        mode=mode,
    )


def window_comparison_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison with the same window and interaction rule on both sides."""
    return window_comparison(spark, tables_dir, mode="aligned")


def error_summary(spark: SparkSession, tables_dir: str, mode: str = "reference") -> DataFrame:
    """Per-team MAE, RMSE, MAPE and mean batch rate of the comparison."""
    return reconcile.summarize_errors(window_comparison(spark, tables_dir, mode))


def error_summary_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-team error metrics of the aligned comparison."""
    return error_summary(spark, tables_dir, mode="aligned")


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error summary as the dashboard prints it."""
    return reconcile.render_report(error_summary(spark, tables_dir))


def hourly_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics per team per UTC hour."""
    return reconcile.hourly_errors(window_comparison(spark, tables_dir))


def engagement_drift_alerts(spark: SparkSession, tables_dir: str, max_mape: float = 0.2) -> DataFrame:
    """Team hours whose stream-versus-batch MAPE exceeds ``max_mape``."""
    return reconcile.drift_alerts(window_comparison(spark, tables_dir), max_mape)


def team_comparison_report(spark: SparkSession, tables_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """The dashboard's comparison table for one team, in window order."""
    return reconcile.team_table(window_comparison(spark, tables_dir), team)


def invalid_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed account windows the error metrics leave out, with the reason."""
    return ranking.invalid_rate_windows(
        windowed_engagement(spark, tables_dir), _accounts(spark, tables_dir)
    )


def peak_windows(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Each account's highest-engagement streamed windows."""
    return ranking.peak_windows(windowed_engagement(spark, tables_dir), _accounts(spark, tables_dir), top)


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each account's window rate."""
    return ranking.rate_quantiles(windowed_engagement(spark, tables_dir), _accounts(spark, tables_dir))


def approx_distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed posts and estimated distinct post ids per account."""
    return ranking.distinct_post_estimate(
        _stream_posts(spark, tables_dir), _accounts(spark, tables_dir)
    )


# --- delivery quality -----------------------------------------------------


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once, byte for byte, per topic."""
    return delivery.duplicate_deliveries(_messages(spark, tables_dir))


def lost_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts that never arrived intact on the stream."""
    stream = decode.decode_fields(_messages(spark, tables_dir))
    archive = _table(spark, tables_dir, "archived_posts")
    return delivery.lost_posts(archive, stream)


def unmapped_team_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team values matching no account code, with counts and a suggestion."""
    stream = decode.timed_posts(_messages(spark, tables_dir))
    archive = _archive(spark, tables_dir).where(F.col("event_time").isNotNull())
    return delivery.unmapped_teams(stream, archive, _accounts(spark, tables_dir))


def redelivery_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, how much repeated deliveries inflate streamed interactions."""
    return delivery.redelivery_inflation(_messages(spark, tables_dir), _accounts(spark, tables_dir))


def topic_team_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload team is not the team owning their topic."""
    return delivery.topic_team_mismatch(_stream_posts(spark, tables_dir), _accounts(spark, tables_dir))


def late_post_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, posts received after their window closed."""
    return delivery.late_post_profile(_stream_posts(spark, tables_dir), _accounts(spark, tables_dir))


def topic_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets, broker times and resume offset per topic partition."""
    return delivery.partition_progress(_messages(spark, tables_dir))


def missed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account windows with archived posts that the stream never produced."""
    return delivery.missed_windows(
        _stream_posts(spark, tables_dir), _archive(spark, tables_dir), _accounts(spark, tables_dir)
    )


def stream_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the share of archive windows the stream produced."""
    return delivery.window_coverage(
        _stream_posts(spark, tables_dir), _archive(spark, tables_dir), _accounts(spark, tables_dir)
    )


def stream_archive_post_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, timed posts on the stream versus rows in the archive."""
    return delivery.stream_archive_counts(
        _stream_posts(spark, tables_dir), _archive(spark, tables_dir), _accounts(spark, tables_dir)
    )


def corrected_engagement(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Windows over stream and archive together, every real post counted once.

    Writes under ``out``: ``posts`` (the merged posts) and ``left_out`` (copies
    without event time or account, with the reason).
    """
    stream = _stream_posts(spark, tables_dir)
    copies = correction.post_copies(stream, _archive(spark, tables_dir), _accounts(spark, tables_dir))
    target = out or run_dir(spark, "corrected-engagement")
    correction.left_out(copies).write.mode("errorifexists").parquet(f"{target}/left_out")
    posts = _stored(correction.merged_posts(copies), f"{target}/posts")
    return correction.corrected_windows(posts, stream)


def refresh_error_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Error metrics of each result that an hourly refresh of the stream's
    windows would have published, by the time messages were received.

    Writes under ``out``: ``windows``, from which
    :func:`postpulse.operators.refreshes.published_at` reads any of the
    results back without the messages, and ``refreshes``, their times.
    """
    stream = _stream_posts(spark, tables_dir)
    target = out or run_dir(spark, "refresh-history")
    versions = _stored(refreshes.window_versions(stream), f"{target}/windows")
    times = _stored(refreshes.refresh_times(stream), f"{target}/refreshes")
    return refreshes.error_history(versions, times, _archive(spark, tables_dir), _accounts(spark, tables_dir))


# --- scrape ingest --------------------------------------------------------


def first_posts_per_scrape(spark: SparkSession, tables_dir: str, cap: int = ingest.DEFAULT_CAP) -> DataFrame:
    """Each scrape's feed capped to its first ``cap`` posts."""
    return ingest.first_posts(_table(spark, tables_dir, "feed_items"), cap)


def attach_follower_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed items with their scrape's handle, team and follower count."""
    return ingest.attach_follower_snapshot(
        _table(spark, tables_dir, "feed_items"), _table(spark, tables_dir, "profile_scrapes")
    )


def orphan_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed scrapes that have no profile row and cannot be ingested."""
    return ingest.orphan_feed_items(
        _table(spark, tables_dir, "feed_items"), _table(spark, tables_dir, "profile_scrapes")
    )


def scrape_engagement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate of each profile scrape over the posts it ingests."""
    return ingest.scrape_engagement(
        _table(spark, tables_dir, "feed_items"), _table(spark, tables_dir, "profile_scrapes")
    )


def account_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers and engagement rate of each scrape beside the one before it."""
    return audience.account_trend(_table(spark, tables_dir, "feed_items"), _table(spark, tables_dir, "profile_scrapes"))


def hashtag_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement of posts with each hashtag, relative to their account's posts."""
    return audience.hashtag_engagement(_table(spark, tables_dir, "feed_items"))


def profile_ingest(
    spark: SparkSession, tables_dir: str, out: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Ingest scrapes into the source archive and report orphaned feeds.

    Writes under ``out``: ``source_archive`` (the six post columns, appended
    as a new batch, or once for each ``batch_id``), and in ``runs/<id>/`` this run's
    ``ingested`` items (with scrape and position) and ``orphan_feed_items``
    report.  Returns the ingested items.
    """
    feed = _table(spark, tables_dir, "feed_items")
    profiles = _table(spark, tables_dir, "profile_scrapes")
    target = out or run_dir(spark, "profile-ingest")
    rows = ingest.ingest_rows(feed, profiles)
    # Each run stages its rows and its orphan report in a folder of its own,
    # and the append to the source archive is keyed by batch id, so rerunning
    # the same ingest batch (after a failure part way) neither fails nor adds
    # its posts twice.
    run = f"{target}/runs/{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(f"{run}/ingested")
    ingested = spark.read.schema(rows.schema).parquet(f"{run}/ingested")
    source_archive(spark, f"{target}/source_archive").write(ingested.select(*POST_FIELDS), batch_id, writer="ingest")
    ingest.orphan_feed_items(feed, profiles).write.mode("errorifexists").parquet(f"{run}/orphan_feed_items")
    return ingested


def source_archive(spark: SparkSession, root: str) -> BatchLedger:
    """The source archive that scrape ingest appends to (six post columns)."""
    return BatchLedger(spark, root, POST)


# --- publishing and the archive -------------------------------------------


def encode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source post with the JSON message text producers send."""
    return publish.encode_posts(_table(spark, tables_dir, "source_posts"))


def publish_posts(
    spark: SparkSession, tables_dir: str, out: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Publish every source post on its account's topic (offline: one folder
    per topic under ``out``) and return the published messages.  A run adds its
    posts; one that repeats a ``batch_id`` adds nothing."""
    routed = publish.route_posts(_table(spark, tables_dir, "source_posts"), _accounts(spark, tables_dir))
    folder = topic_io.topic_folder(spark, out or run_dir(spark, "topics"))
    topic_io.publish_offline(publish.topic_messages(routed), folder, batch_id)
    return topic_io.published_messages(folder)


def union_team_feeds(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] = DEFAULT_FEED_TEAMS
) -> DataFrame:
    """Decoded posts of several teams' topics as one feed, duplicates kept."""
    subscribed = publish.subscribe(_messages(spark, tables_dir), _accounts(spark, tables_dir), list(teams))
    return decode.decode_messages(subscribed).select(
        "topic", "partition", "offset", "event_time", "post_id", "likes", "comments", "followers", "team"
    )


# The delivered archive written by a replay also records the topic each
# post was sent to (NULL when its team has no account).
TOPIC_FIELD = T.StructType([T.StructField("topic", T.StringType())])


def replay_batch(
    routed: DataFrame,
    archive: PostArchive,
    topics: BatchLedger | str,
    batch_id: int | None,
    writer: str = "replay",
) -> None:
    """Publish one batch of routed posts and append it to the archive, both
    keyed by ``writer`` and ``batch_id`` so a retried batch is written once.

    ``topics`` is an offline folder or the servers of a Kafka cluster, to
    which a retried batch is sent again.
    """
    routed = routed.persist()
    try:
        messages = publish.topic_messages(routed)
        if isinstance(topics, str):
            topic_io.kafka_publish(messages, topics)
        else:
            topic_io.publish_offline(messages, topics, batch_id, writer)
        archive.append(routed, batch_id, writer)
    finally:
        routed.unpersist()


def publish_and_archive(
    spark: SparkSession, tables_dir: str, out: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Replay the source archive: publish each post to its team's topic and
    append it unchanged (with the topic it went to) to the delivered archive.
    A run that may be retried needs a ``batch_id``, which is replayed once."""
    target = out or run_dir(spark, "replay")
    routed = publish.route_posts(_table(spark, tables_dir, "source_posts"), _accounts(spark, tables_dir))
    archive = PostArchive(spark, f"{target}/archive", extra=TOPIC_FIELD)
    replay_batch(routed, archive, topic_io.topic_folder(spark, f"{target}/topics"), batch_id)
    return archive.read().select(*POST_FIELDS, "topic")


def archive_append(
    spark: SparkSession, tables_dir: str, out: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Lay the delivered archive out by team and event date (once for each
    ``out``), append the source posts as a new batch, and return the archive
    after the append.  A run that repeats a ``batch_id`` appends nothing."""
    archive = PostArchive(spark, out or run_dir(spark, "archive"))
    archive.append(_table(spark, tables_dir, "archived_posts"), 0, writer="delivered archive")
    archive.append(_table(spark, tables_dir, "source_posts"), batch_id)
    return archive.read()


def archive_reload_team(
    spark: SparkSession, tables_dir: str, team: str = "KSA", out: str | None = None
) -> DataFrame:
    """Reload one team's part of the archive from the source archive."""
    archive = PostArchive(spark, out or run_dir(spark, "archive"))
    archive.append(_table(spark, tables_dir, "archived_posts"), 0, writer="delivered archive")
    archive.reload_team(_table(spark, tables_dir, "source_posts"), team)
    return archive.posts()


__all__ = [name for name in dir() if not name.startswith("_")]
