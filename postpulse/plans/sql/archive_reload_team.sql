-- archive_reload_team: reference SQL for DuckDB over the tables as views named after them.
SELECT "timestamp", post_id, likes, comments, followers, team FROM archived_posts
WHERE team IS NULL OR team <> 'KSA'
UNION ALL
SELECT "timestamp", post_id, likes, comments, followers, team FROM source_posts WHERE team = 'KSA'
