-- account_engagement_ranking: reference SQL for DuckDB over the tables as views named after them.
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
totals AS (
  SELECT team, COUNT(*) AS posts,
         CASE WHEN AVG(followers) > 0 THEN 100 * CAST(COALESCE(SUM(likes), 0) + COALESCE(SUM(comments), 0) AS BIGINT) / AVG(followers) ELSE 0.0 END AS engagement_rate
  FROM archive WHERE event_time IS NOT NULL
  GROUP BY team
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY t.engagement_rate DESC, t.team ASC) AS INTEGER) AS rank,
         t.team, a.display_name, t.posts, t.engagement_rate
  FROM totals t JOIN accounts a ON a.team = t.team
)
SELECT rank, team, display_name, posts, engagement_rate FROM ranked WHERE rank <= 10
