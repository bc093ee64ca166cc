-- decode_post_messages: reference SQL for DuckDB over the tables as views named after them.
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
)
SELECT topic, "partition", "offset", received_at, event_time, post_id, likes, comments, followers, team FROM decoded
