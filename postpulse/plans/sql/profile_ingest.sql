-- profile_ingest: reference SQL for DuckDB over the tables as views named after them.
WITH dedup AS (
  SELECT DISTINCT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM feed_items
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scrape_id ORDER BY feed_pos) AS pos_rank FROM dedup
),
kept AS (
  SELECT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM ranked WHERE pos_rank <= 700
)
SELECT k.scrape_id, k.feed_pos,
       CASE WHEN microsecond(k.captured_at) % 1000000 = 0 THEN strftime(k.captured_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(k.captured_at, '%Y-%m-%dT%H:%M:%S.%f') END AS "timestamp",
       k.shortcode AS post_id, k.likes, k.comments, p.followers, p.team
FROM kept k JOIN profile_scrapes p ON p.scrape_id = k.scrape_id
