-- refresh_error_history: reference SQL for DuckDB over the tables as views named after them.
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
refreshes AS (
  SELECT DISTINCT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS refreshed_at FROM decoded
),
stream AS (
  SELECT r.refreshed_at, d.team, time_bucket(INTERVAL 15 SECOND, d.event_time, TIMESTAMP '1970-01-01') AS start,
         SUM(CAST(likes AS BIGINT) + comments) AS interactions, AVG(followers) AS average_followers
  FROM refreshes r JOIN decoded d ON d.received_at < r.refreshed_at
  WHERE d.event_time IS NOT NULL AND d.team IN (SELECT team FROM accounts)
  GROUP BY ALL
),
rated AS (
  SELECT *, CASE WHEN average_followers = 0 THEN NULL ELSE 100 * interactions / average_followers END AS engagement_rate
  FROM stream
),
batch AS (
  SELECT s.team, s.start, COALESCE(SUM(a.likes), 0) + COALESCE(SUM(a.comments), 0) AS batch_interactions,
         AVG(a.followers) AS batch_followers
  FROM (SELECT DISTINCT team, start FROM stream) s
  JOIN archive a ON a.team = s.team AND date_trunc('second', a.event_time) BETWEEN s.start AND s.start + INTERVAL 15 SECOND
  GROUP BY s.team, s.start
),
compared AS (
  SELECT r.refreshed_at, r.team, r.engagement_rate AS rate,
         CASE WHEN b.batch_followers > 0 THEN 100 * b.batch_interactions / b.batch_followers ELSE 0.0 END AS batch_rate
  FROM rated r LEFT JOIN batch b USING (team, start)
)
SELECT refreshed_at, team, COUNT(*) AS windows, COUNT(*) FILTER (rate > 0) AS valid_windows,
       AVG(abs(rate - batch_rate)) FILTER (rate > 0) AS mae, sqrt(AVG((rate - batch_rate) ** 2) FILTER (rate > 0)) AS rmse,
       AVG(abs(rate - batch_rate) / rate) FILTER (rate > 0) AS mape,
       COALESCE(AVG(batch_rate) FILTER (rate > 0), 0) AS overall_batch_engagement
FROM compared GROUP BY refreshed_at, team
