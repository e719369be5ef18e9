SELECT sequence_number, row_number() OVER (ORDER BY sequence_number) AS record_no,
    (record_no + 9) // 10 AS fetch_no, payload_text, order_id, order_date, order_status
FROM decoded_records
WHERE shard_no = 1
