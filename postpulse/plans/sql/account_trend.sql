-- account_trend: reference SQL for DuckDB over the tables as views named after them.
WITH dedup AS (
  SELECT DISTINCT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM feed_items
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scrape_id ORDER BY feed_pos) AS pos_rank FROM dedup
),
kept AS (
  SELECT scrape_id, feed_pos, shortcode, likes, comments, captured_at FROM ranked WHERE pos_rank <= 700
),
per_scrape AS (
  SELECT scrape_id, COUNT(*) AS posts, CAST(COALESCE(SUM(likes), 0) + COALESCE(SUM(comments), 0) AS BIGINT) AS interactions
  FROM kept GROUP BY scrape_id
),
scrapes AS (
  SELECT p.scrape_id, translate(CASE WHEN p.username LIKE '@%' THEN substr(p.username, 2) ELSE p.username END,
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle,
         p.scraped_at, p.followers,
         CASE WHEN p.followers > 0 THEN 100 * COALESCE(s.interactions, 0) / p.followers END AS engagement_rate
  FROM profile_scrapes p LEFT JOIN per_scrape s ON s.scrape_id = p.scrape_id
)
SELECT scrape_id, handle, scraped_at, followers, followers - lag(followers) OVER same AS follower_change,
       engagement_rate, lag(engagement_rate) OVER same AS previous_engagement_rate
FROM scrapes WINDOW same AS (PARTITION BY handle ORDER BY scraped_at, scrape_id)
