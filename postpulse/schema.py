"""Record types: the post on the wire and at rest, messages, and results."""

from __future__ import annotations

from pyspark.sql import types as T

# The six-field post as producers encode it and as both archives store it.
POST_FIELDS = ("timestamp", "post_id", "likes", "comments", "followers", "team")

POST = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("comments", T.IntegerType()),
        T.StructField("followers", T.LongType()),
        T.StructField("team", T.StringType()),
    ]
)

# A topic message as a Kafka source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The team-to-topic mapping: one row per account.
ACCOUNT = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("topic_partitions", T.IntegerType()),
    ]
)

# One row per profile scrape.
PROFILE_SCRAPE = T.StructType(
    [
        T.StructField("scrape_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

# One row per post seen in a scrape's exported feed.
FEED_ITEM = T.StructType(
    [
        T.StructField("scrape_id", T.LongType()),
        T.StructField("feed_pos", T.LongType()),
        T.StructField("shortcode", T.StringType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("comments", T.IntegerType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("caption", T.StringType()),
    ]
)

# The decoded post, one row per message.
DECODED_POST = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("comments", T.IntegerType()),
        T.StructField("followers", T.LongType()),
        T.StructField("team", T.StringType()),
    ]
)

# One engagement window per (team, window).
WINDOW_RESULT = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("interactions", T.LongType()),
        T.StructField("average_followers", T.DoubleType()),
        T.StructField("engagement_rate", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "post_messages": MESSAGE,
    "archived_posts": POST,
    "source_posts": POST,
    "accounts": ACCOUNT,
    "profile_scrapes": PROFILE_SCRAPE,
    "feed_items": FEED_ITEM,
}
