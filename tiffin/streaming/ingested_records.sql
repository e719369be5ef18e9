-- The records that the ingest keeps: of those that are not late, the first of each order id.
SELECT * FROM batched_records
WHERE NOT is_late
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, sequence_number) = 1
