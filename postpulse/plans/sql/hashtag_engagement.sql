-- hashtag_engagement: reference SQL for DuckDB over the tables as views named after them.
WITH posts AS (
  SELECT *, CAST(likes AS BIGINT) + comments AS interactions
  FROM (SELECT DISTINCT * FROM feed_items WHERE likes IS NOT NULL AND comments IS NOT NULL)
),
relative AS (
  SELECT caption, interactions / AVG(interactions) OVER (PARTITION BY scrape_id) AS engagement
  FROM posts QUALIFY AVG(interactions) OVER (PARTITION BY scrape_id) > 0
),
tagged AS (
  SELECT unnest(list_distinct(regexp_extract_all(
           translate(caption, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag,
         engagement
  FROM relative
)
SELECT hashtag, COUNT(*) AS posts, AVG(engagement) AS relative_engagement FROM tagged GROUP BY hashtag
