-- archive_windowed_engagement: reference SQL for DuckDB over the tables as views named after them.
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
win AS (
  SELECT team,
         strftime(time_bucket(INTERVAL 15 SECOND, event_time, TIMESTAMP '1970-01-01'), '%Y-%m-%d %H:%M:%S') AS window_start,
         strftime(time_bucket(INTERVAL 15 SECOND, event_time, TIMESTAMP '1970-01-01') + INTERVAL 15 SECOND, '%Y-%m-%d %H:%M:%S') AS window_end,
         CAST(SUM(CAST(likes AS BIGINT) + comments) AS BIGINT) AS interactions,
         AVG(followers) AS average_followers
  FROM archive
  WHERE event_time IS NOT NULL
  GROUP BY team, time_bucket(INTERVAL 15 SECOND, event_time, TIMESTAMP '1970-01-01')
),
win_rated AS (
  SELECT *, CASE WHEN average_followers = 0 THEN NULL ELSE 100 * interactions / average_followers END AS engagement_rate
  FROM win
)
SELECT team, window_start, window_end, interactions, average_followers, engagement_rate FROM win_rated
