WITH openings AS (
    SELECT order_id, restaurant_id, driver_id, arrived_at AS opened_at, arrived_at + INTERVAL 1 HOUR AS due_at
    FROM decoded_records
    WHERE order_id IS NOT NULL AND status = 'processing'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, sequence_number) = 1
)
SELECT * FROM openings o
WHERE due_at < (SELECT max(arrived_at) FROM order_records)
    AND NOT EXISTS (
        FROM decoded_records r
        WHERE r.order_id = o.order_id AND r.status IN ('delivered', 'cancelled') AND r.arrived_at <= o.due_at
    )
