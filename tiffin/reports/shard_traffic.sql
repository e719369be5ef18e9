WITH counted AS (
    SELECT arrived_at::DATE AS arrival_day, shard_no, partition_key,
        count(*) OVER same_second AS second_records,
        sum(octet_length(payload)) OVER same_second AS second_bytes,
        count(*) OVER (PARTITION BY arrival_day, shard_no, partition_key) AS key_records
    FROM order_records
    WINDOW same_second AS (PARTITION BY shard_no, date_trunc('second', arrived_at))
)
SELECT arrival_day, shard_no, count(*) AS record_count,
    record_count / sum(record_count) OVER (PARTITION BY arrival_day) AS day_share,
    max(second_records) AS peak_records, max(second_bytes)::BIGINT AS peak_bytes,
    first(partition_key ORDER BY key_records DESC, partition_key) AS top_key, max(key_records) AS top_key_records
FROM counted
GROUP BY arrival_day, shard_no
