-- first_posts_per_scrape: reference SQL for DuckDB over the tables as views named after them.
WITH dedup AS (
  SELECT DISTINCT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM feed_items
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scrape_id ORDER BY feed_pos) AS pos_rank FROM dedup
),
kept AS (
  SELECT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM ranked WHERE pos_rank <= 700
)
SELECT * FROM kept
