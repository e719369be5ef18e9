WITH deliveries AS (
    SELECT DISTINCT driver_id, order_id, order_date AS starts_at, order_date + to_minutes(delivery_time) AS ends_at
    FROM distinct_orders
    WHERE status = 'delivered' AND delivery_time > 0
)
SELECT driver_id, a.order_id AS first_order_id, b.order_id AS second_order_id,
    greatest(a.starts_at, b.starts_at) AS overlap_start, least(a.ends_at, b.ends_at) AS overlap_end
FROM deliveries a JOIN deliveries b USING (driver_id)
WHERE a.order_id < b.order_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
