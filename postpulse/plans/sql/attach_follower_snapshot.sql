-- attach_follower_snapshot: reference SQL for DuckDB over the tables as views named after them.
WITH dedup AS (
  SELECT DISTINCT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM feed_items
)
SELECT d.scrape_id, d.feed_pos, d.shortcode, d.likes, d.comments, d.captured_at, p.username, p.team, p.followers, p.scraped_at
FROM dedup d JOIN profile_scrapes p ON p.scrape_id = d.scrape_id
