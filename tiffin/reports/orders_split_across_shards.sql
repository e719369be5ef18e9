SELECT order_id, count(DISTINCT shard_no) AS shard_count, count(*) AS record_count,
    count(*) FILTER (partition_key <> order_id::VARCHAR) AS miskeyed_records
FROM decoded_records
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING shard_count > 1
