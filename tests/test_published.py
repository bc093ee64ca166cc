"""Published topic folders read back as a stream."""

from oracle import differences, spark_rows
from postpulse.operators.windows import engagement_windows
from postpulse.sources.tables import read_table, with_event_time
from postpulse.streaming.published import stream_published_engagement


def test_windows_equal_those_of_the_source_posts(spark, small_tables, scratch):
    found = stream_published_engagement(spark, small_tables, out=scratch)
    known = read_table(spark, small_tables, "accounts").select("team")
    posts = with_event_time(read_table(spark, small_tables, "source_posts")).join(known, "team", "left_semi")
    left, right = differences(spark_rows(found), spark_rows(engagement_windows(posts)))
    assert not left and not right, (left[:3], right[:3])
