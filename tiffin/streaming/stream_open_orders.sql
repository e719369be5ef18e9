WITH stages(status, stage) AS (
    VALUES ('processing', 1), ('on the way', 2), ('delivered', 3), ('cancelled', 3)
), current_records AS (
    SELECT * FROM decoded_records JOIN stages USING (status)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage DESC, arrived_at DESC, sequence_number DESC) = 1
)
SELECT restaurant_id,
    count(*) FILTER (status = 'processing') AS processing_count,
    count(*) FILTER (status = 'on the way') AS on_the_way_count,
    count(*) FILTER (status = 'delivered') AS delivered_count,
    count(*) FILTER (status = 'cancelled') AS cancelled_count,
    coalesce(sum(order_value) FILTER (stage < 3), 0)::DECIMAL(18, 2) AS open_value,
    min(order_date) FILTER (stage < 3) AS oldest_open_date
FROM current_records
GROUP BY restaurant_id
