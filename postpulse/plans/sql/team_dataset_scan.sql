-- team_dataset_scan: reference SQL for DuckDB over the tables as views named after them.
SELECT p."timestamp", p.post_id, p.likes, p.comments, p.followers, p.team, a.username, a.display_name
FROM archived_posts p JOIN accounts a ON a.team = p.team
WHERE p.team = 'DNR'
