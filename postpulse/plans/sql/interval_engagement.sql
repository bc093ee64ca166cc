-- interval_engagement: reference SQL for DuckDB over the tables as views named after them.
WITH archive AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
        THEN try_cast(regexp_replace("timestamp", '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP)
             - CASE WHEN regexp_matches("timestamp", '[+-][0-9]{2}(:?[0-9]{2})?$')
                    THEN (CASE WHEN regexp_extract("timestamp", '([+-])[0-9]{2}(:?[0-9]{2})?$', 1) = '-' THEN -1 ELSE 1 END)
                         * to_minutes(CAST(regexp_extract("timestamp", '[+-]([0-9]{2})(:?[0-9]{2})?$', 1) AS INTEGER) * 60
                                      + COALESCE(TRY_CAST(NULLIF(regexp_extract("timestamp", '[+-][0-9]{2}:?([0-9]{2})$', 1), '') AS INTEGER), 0))
                    ELSE INTERVAL 0 MINUTE END
   END AS event_time
  FROM archived_posts
),
picked AS (
  SELECT * FROM archive
  WHERE team = 'VMR'
    AND date_trunc('second', event_time) BETWEEN TIMESTAMP '2024-05-01 12:00:00' AND TIMESTAMP '2024-05-01 12:01:00'
),
totals AS (
  SELECT COUNT(*) AS posts,
         CAST(COALESCE(SUM(likes), 0) + COALESCE(SUM(comments), 0) AS BIGINT) AS interactions,
         AVG(followers) AS average_followers
  FROM picked
)
SELECT 'VMR' AS team, posts, interactions, average_followers,
       CASE WHEN average_followers > 0 THEN 100 * interactions / average_followers ELSE 0.0 END AS batch_engagement_rate
FROM totals
