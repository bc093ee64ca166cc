"""Engagement-rate and error expressions.

Two rate definitions exist and must not be merged:

* the **stream rate** adds likes and comments per post (a post with either
  missing contributes nothing), sums over the window and divides by the mean
  follower count; it is NULL when the mean is NULL or 0 and negative for
  negative followers;
* the **batch rate** sums likes and comments separately (missing values
  skipped, 0 when none) and is 0 unless the mean follower count is above 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_interactions(likes: Column, comments: Column) -> Column:
    """Likes plus comments of one post as 64-bit; NULL if either is NULL."""
    return likes.cast("long") + comments.cast("long")


def stream_rate(interactions: Column, average_followers: Column) -> Column:
    """100 * interactions / mean followers; NULL on NULL input or zero mean."""
    return F.try_divide(F.lit(100) * interactions, average_followers)


def batch_interactions_sum(likes: Column, comments: Column) -> Column:
    """Aggregate: sum of non-NULL likes plus sum of non-NULL comments, 0 if none."""
    return F.coalesce(F.sum(likes.cast("long")), F.lit(0)) + F.coalesce(
        F.sum(comments.cast("long")), F.lit(0)
    )


def batch_rate(interactions: Column, average_followers: Column) -> Column:
    """100 * interactions / mean followers when the mean is above 0, else 0."""
    return F.when(
        average_followers > 0, F.lit(100) * interactions / average_followers
    ).otherwise(F.lit(0.0))


def absolute_error(rate: Column, batch: Column) -> Column:
    """|stream - batch|, only where the stream rate is above 0."""
    return F.when(rate > 0, F.abs(rate - batch))


def relative_error(rate: Column, batch: Column) -> Column:
    """Absolute error as a fraction of the stream rate, where that is above 0."""
    return F.when(rate > 0, F.abs(rate - batch) / rate)
