SELECT restaurant_id, date_trunc('hour', order_date) AS hour_start, count(*) AS order_count,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS total_value,
    coalesce(sum(delivery_fee), 0)::DECIMAL(18, 2) AS total_fees,
    max(order_value) AS max_value
FROM first_records
WHERE order_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
