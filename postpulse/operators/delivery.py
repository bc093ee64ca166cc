"""Delivery-quality reports: what the stream lost, repeated, mislabelled or
received late compared with the archive.

Every report aggregates before it joins: the big inputs (messages, archive
rows) are reduced to one row per key with partial, map-side aggregation, and
only those small results meet the account mapping or each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.rates import post_interactions
from postpulse.functions.text import bound_text
from postpulse.operators.decode import decode_fields
from postpulse.operators.dimension import normalized_team, only_account_teams
from postpulse.operators.windows import tumbling

SIX_FIELDS = ("timestamp", "post_id", "likes", "comments", "followers", "team")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of byte-identical payloads delivered more than once per topic."""
    return (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_received"),
            F.max("timestamp").alias("last_received"),
        )
        .where(F.col("deliveries") > 1)
    )


def lost_posts(archive_rows: DataFrame, stream_fields: DataFrame) -> DataFrame:
    """Archive rows that no decoded message matches on all six fields.

    A multiset difference: each stream row cancels at most one equal archive
    row, NULL equal to NULL.  Both sides are stacked with a side marker and
    counted in one aggregation (one shuffle, grouping treats NULLs as equal),
    so no join and no per-row pairing is needed.
    """
    archive = archive_rows.select(
        *SIX_FIELDS, F.lit(1).alias("in_archive"), F.lit(0).alias("in_stream")
    )
    any_field = F.greatest(*[F.col(c).isNotNull().cast("int") for c in SIX_FIELDS]) > 0
    stream = stream_fields.where(any_field).select(
        *SIX_FIELDS, F.lit(0).alias("in_archive"), F.lit(1).alias("in_stream")
    )
    counted = archive.unionByName(stream).groupBy(*SIX_FIELDS).agg(
        F.sum("in_archive").alias("archived"), F.sum("in_stream").alias("streamed")
    )
    return counted.where(F.col("archived") > F.col("streamed")).select(
        *SIX_FIELDS, (F.col("archived") - F.col("streamed")).cast("long").alias("copies")
    )


def unmapped_teams(stream_posts: DataFrame, archive_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Team values (NULL included) that are not exactly an account's team,
    with stream and archive counts and the account they most likely mean
    (same code once surrounding white space is removed and letters are
    upper-cased)."""
    counts = (
        stream_posts.select("team", F.lit(1).alias("s"), F.lit(0).alias("a"))
        .unionByName(archive_posts.select("team", F.lit(0).alias("s"), F.lit(1).alias("a")))
        .groupBy("team")
        .agg(
            F.sum("s").cast("long").alias("stream_posts"),
            F.sum("a").cast("long").alias("archive_posts"),
        )
    )
    teams = accounts.select("team").where(F.col("team").isNotNull()).distinct()
    unmapped = counts.join(teams, "team", "left_anti")
    suggestions = teams.select(F.col("team").alias("suggested_team"))
    return unmapped.join(
        suggestions, normalized_team(F.col("team")) == F.col("suggested_team"), "left"
    ).select("team", "stream_posts", "archive_posts", "suggested_team")


def topic_team_mismatch(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (topic, payload team): messages whose non-NULL team is not the
    team of the account owning the topic."""
    counted = (
        posts.where(F.col("team").isNotNull())
        .groupBy("topic", "team")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    owners = accounts.select(F.col("username").alias("topic"), F.col("team").alias("expected_team"))
    return (
        counted.join(owners, "topic")
        .where(F.col("team") != F.col("expected_team"))
        .select("topic", "team", "messages", "expected_team")
    )


def late_post_profile(posts: DataFrame, accounts: DataFrame, duration: int = 15) -> DataFrame:
    """Per account: posts, those received after their window closed, the
    greatest such lateness in seconds, and those received before their own
    post time."""
    timed = posts.where(F.col("event_time").isNotNull())
    window_end = tumbling(F.col("event_time"), duration).end
    lateness = F.unix_micros(F.col("received_at")) - F.unix_micros(window_end)
    flagged = timed.select(
        "team",
        lateness.alias("late_us"),
        (F.col("received_at") < F.col("event_time")).alias("early"),
    )
    profile = flagged.groupBy("team").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("late_us") > 0, True)).alias("late_posts"),
        (F.max(F.when(F.col("late_us") > 0, F.col("late_us"))) / F.lit(1_000_000.0)).alias(
            "max_lateness_seconds"
        ),
        F.count(F.when(F.col("early"), True)).alias("early_posts"),
    )
    return only_account_teams(profile, accounts)


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, the offset a reader that
    consumed everything resumes from, and the broker time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("first_received"),
        F.max("timestamp").alias("last_received"),
    )


def window_keys(posts: DataFrame, duration: int = 15) -> DataFrame:
    """One row per (team, window start timestamp) holding timed posts, with
    their count.  Keying both sides of a window comparison this way lets
    their join reuse the aggregation's partitioning."""
    start = tumbling(F.col("event_time"), duration).start
    return (
        posts.where(F.col("event_time").isNotNull())
        .groupBy("team", start.alias("start"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def missed_windows(
    stream_posts: DataFrame, archive_posts: DataFrame, accounts: DataFrame, duration: int = 15
) -> DataFrame:
    """Account windows that hold archive posts but were never streamed."""
    archived = only_account_teams(window_keys(archive_posts, duration), accounts)
    streamed = window_keys(stream_posts, duration).select("team", "start")
    missed = archived.join(streamed, ["team", "start"], "left_anti")
    return missed.select(
        "team",
        bound_text(F.col("start")).alias("window_start"),
        bound_text(F.col("start") + F.expr(f"INTERVAL {duration} SECONDS")).alias("window_end"),
        F.col("posts").alias("archived_posts"),
    )


def stream_archive_counts(
    stream_posts: DataFrame, archive_posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Per account (all of them, zero counts included): timed posts on the
    stream, timed rows in the archive, and their difference."""
    counts = (
        stream_posts.where(F.col("event_time").isNotNull())
        .select("team", F.lit(1).alias("s"), F.lit(0).alias("a"))
        .unionByName(
            archive_posts.where(F.col("event_time").isNotNull()).select(
                "team", F.lit(0).alias("s"), F.lit(1).alias("a")
            )
        )
        .groupBy("team")
        .agg(F.sum("s").alias("stream_posts"), F.sum("a").alias("archive_posts"))
    )
    teams = accounts.select("team").where(F.col("team").isNotNull()).distinct()
    joined = teams.join(counts, "team", "left")
    stream = F.coalesce(F.col("stream_posts"), F.lit(0)).cast("long")
    archive = F.coalesce(F.col("archive_posts"), F.lit(0)).cast("long")
    return joined.select(
        "team",
        stream.alias("stream_posts"),
        archive.alias("archive_posts"),
        (stream - archive).alias("difference"),
    )


def window_coverage(
    stream_posts: DataFrame, archive_posts: DataFrame, accounts: DataFrame, duration: int = 15
) -> DataFrame:
    """Per account: windows holding archive posts, how many of them the
    stream produced, how many it missed, and the covered fraction (NULL when
    the archive has no window for the account).

    Both sides are reduced to one row per (team, window start) before they
    meet, on exactly those keys.
    """
    archived = only_account_teams(window_keys(archive_posts, duration), accounts)
    streamed = window_keys(stream_posts, duration).select("team", "start", F.lit(1).alias("streamed"))
    marked = archived.join(streamed, ["team", "start"], "left")
    per_team = marked.groupBy("team").agg(
        F.count(F.lit(1)).alias("archive_windows"),
        F.count("streamed").alias("streamed_windows"),
    )
    teams = accounts.select("team").where(F.col("team").isNotNull()).distinct()
    joined = teams.join(per_team, "team", "left")
    archive_n = F.coalesce(F.col("archive_windows"), F.lit(0)).cast("long")
    streamed_n = F.coalesce(F.col("streamed_windows"), F.lit(0)).cast("long")
    return joined.select(
        "team",
        archive_n.alias("archive_windows"),
        streamed_n.alias("streamed_windows"),
        (archive_n - streamed_n).alias("missed_windows"),
        F.when(archive_n > 0, streamed_n / archive_n).alias("coverage"),
    )


def redelivery_inflation(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: how much byte-identical redeliveries inflate the stream.

    Deliveries are decoded messages with an event time and an exact account
    team.  A redelivery is a further copy of a payload already delivered on
    the same topic.  ``interactions`` counts every delivery (as the window
    rate does); ``distinct_interactions`` counts each payload once;
    ``inflation_pct`` is the excess over the distinct total, in percent
    (NULL when that total is 0 or NULL).

    Copies are first collapsed per (topic, payload digest) with map-side
    combining, so payloads are not shuffled and the per-team totals aggregate
    one row per payload.
    """
    timed = decode_fields(messages).where(F.col("event_time").isNotNull())
    per_payload = timed.groupBy("team", "topic", F.sha2("value", 256)).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(post_interactions(F.col("likes"), F.col("comments"))).alias("each"),
    )
    totals = per_payload.groupBy("team").agg(
        F.sum("copies").alias("deliveries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redeliveries"),
        F.sum(F.col("each") * F.col("copies")).alias("interactions"),
        F.sum("each").alias("distinct_interactions"),
    )
    excess = F.col("interactions") - F.col("distinct_interactions")
    return only_account_teams(totals, accounts).select(
        "team",
        "deliveries",
        "redeliveries",
        "interactions",
        "distinct_interactions",
        F.try_divide(F.lit(100.0) * excess, F.col("distinct_interactions")).alias("inflation_pct"),
    )
