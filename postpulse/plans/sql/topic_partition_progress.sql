-- topic_partition_progress: reference SQL for DuckDB over the tables as views named after them.
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") + 1 AS next_offset,
       MIN(timezone('UTC', "timestamp")) AS first_received, MAX(timezone('UTC', "timestamp")) AS last_received
FROM post_messages GROUP BY topic, "partition"
