SELECT sequence_number, order_id, order_date, batch_day, cutoff,
    bool_and(is_late) OVER (PARTITION BY order_id) AS order_lost
FROM batched_records
QUALIFY is_late
