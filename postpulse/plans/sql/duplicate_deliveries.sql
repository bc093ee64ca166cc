-- duplicate_deliveries: reference SQL for DuckDB over the tables as views named after them.
SELECT topic, value, COUNT(*) AS deliveries,
       MIN(timezone('UTC', "timestamp")) AS first_received, MAX(timezone('UTC', "timestamp")) AS last_received
FROM post_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value
HAVING COUNT(*) > 1
