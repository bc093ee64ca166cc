-- orphan_feed_items: reference SQL for DuckDB over the tables as views named after them.
SELECT scrape_id, COUNT(DISTINCT feed_pos) AS items, MIN(captured_at) AS first_captured, MAX(captured_at) AS last_captured
FROM feed_items
WHERE scrape_id NOT IN (SELECT scrape_id FROM profile_scrapes)
GROUP BY scrape_id
