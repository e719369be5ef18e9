SELECT sequence_number, arrived_at, order_id, order_date, order_status
FROM decoded_records
QUALIFY coalesce(
    arrived_at > lag(arrived_at) OVER (PARTITION BY order_id ORDER BY arrived_at, sequence_number) + INTERVAL 10 MINUTE,
    true
)
