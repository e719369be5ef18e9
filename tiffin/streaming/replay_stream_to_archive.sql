SELECT arrived_at::DATE AS arrival_day, shard_no, count(*) AS record_count,
    min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence,
    sum(octet_length(payload))::BIGINT AS payload_bytes, count(DISTINCT payload) AS distinct_payloads
FROM order_records
GROUP BY ALL
