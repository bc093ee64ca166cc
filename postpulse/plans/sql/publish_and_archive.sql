-- publish_and_archive: reference SQL for DuckDB over the tables as views named after them.
SELECT s."timestamp", s.post_id, s.likes, s.comments, s.followers, s.team, a.username AS topic
FROM source_posts s LEFT JOIN accounts a ON a.team = s.team
