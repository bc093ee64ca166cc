-- batch_window_rates: reference SQL for DuckDB over the tables as views named after them.
WITH -- Messages decoded: payload bytes must be UTF-8 text holding a JSON object;
-- likes/comments must be JSON integers within 32 bits, followers within 64.
raw AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS received_at, value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
  FROM post_messages
),
obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM raw
),
fields AS (
  SELECT topic, "partition", "offset", received_at, value, txt, j,
         j->>'$.timestamp' AS ts_text,
         j->>'$.post_id' AS post_id,
         CASE WHEN json_type(j, '$.likes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.likes' AS INTEGER) END AS likes,
         CASE WHEN json_type(j, '$.comments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.comments' AS INTEGER) END AS comments,
         CASE WHEN json_type(j, '$.followers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.followers' AS BIGINT) END AS followers,
         j->>'$.team' AS team
  FROM obj
),
decoded AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
        THEN try_cast(regexp_replace(ts_text, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP)
             - CASE WHEN regexp_matches(ts_text, '[+-][0-9]{2}(:?[0-9]{2})?$')
                    THEN (CASE WHEN regexp_extract(ts_text, '([+-])[0-9]{2}(:?[0-9]{2})?$', 1) = '-' THEN -1 ELSE 1 END)
                         * to_minutes(CAST(regexp_extract(ts_text, '[+-]([0-9]{2})(:?[0-9]{2})?$', 1) AS INTEGER) * 60
                                      + COALESCE(TRY_CAST(NULLIF(regexp_extract(ts_text, '[+-][0-9]{2}:?([0-9]{2})$', 1), '') AS INTEGER), 0))
                    ELSE INTERVAL 0 MINUTE END
   END AS event_time
  FROM fields
),
archive AS (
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
  FROM decoded
  WHERE event_time IS NOT NULL
  GROUP BY team, time_bucket(INTERVAL 15 SECOND, event_time, TIMESTAMP '1970-01-01')
),
win_rated AS (
  SELECT *, CASE WHEN average_followers = 0 THEN NULL ELSE 100 * interactions / average_followers END AS engagement_rate
  FROM win
),
stream AS (
  SELECT * FROM win_rated WHERE team IN (SELECT team FROM accounts)
),
batch AS (
  SELECT s.team, s.window_start,
         COALESCE(SUM(a.likes), 0) + COALESCE(SUM(a.comments), 0) AS batch_interactions,
         AVG(a.followers) AS batch_followers
  FROM stream s
  LEFT JOIN archive a ON a.team = s.team AND date_trunc('second', a.event_time) BETWEEN CAST(s.window_start AS TIMESTAMP) AND CAST(s.window_end AS TIMESTAMP)
  GROUP BY s.team, s.window_start
),
comparison AS (
  SELECT s.team, s.window_start, s.window_end, s.engagement_rate,
         CASE WHEN b.batch_followers > 0 THEN 100 * b.batch_interactions / b.batch_followers ELSE 0.0 END AS batch_engagement_rate
  FROM stream s JOIN batch b ON b.team = s.team AND b.window_start = s.window_start
),
errors AS (
  SELECT team, window_start, window_end, engagement_rate, batch_engagement_rate,
         CASE WHEN engagement_rate > 0 THEN abs(engagement_rate - batch_engagement_rate) END AS absolute_error,
         CASE WHEN engagement_rate > 0 THEN abs(engagement_rate - batch_engagement_rate) / engagement_rate END AS relative_error
  FROM comparison
)
SELECT team, window_start, window_end, batch_engagement_rate FROM comparison
