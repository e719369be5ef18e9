SELECT o.order_id, o.customer_id, o.arrived_at, count(*) AS recent_orders,
    coalesce(sum(earlier.order_value), 0)::DECIMAL(18, 2) AS recent_value
FROM first_records o JOIN first_records earlier USING (customer_id)
WHERE o.order_id IS NOT NULL AND earlier.order_id IS NOT NULL
    AND (earlier.arrived_at, earlier.sequence_number) <= (o.arrived_at, o.sequence_number)
    AND earlier.arrived_at >= o.arrived_at - INTERVAL 10 MINUTE
GROUP BY ALL
HAVING recent_orders >= 3
