SELECT driver_id, week_start, driver_name, count(*) AS delivery_count,
    coalesce(sum(delivery_fee), 0)::DECIMAL(18, 2) AS fees,
    coalesce(sum(tip_amount), 0)::DECIMAL(18, 2) AS tips,
    (fees + tips)::DECIMAL(18, 2) AS earnings,
    coalesce(sum(delivery_time) FILTER (delivery_time > 0), 0)::BIGINT AS delivery_minutes,
    60 * earnings / nullif(delivery_minutes, 0) AS earnings_per_hour
FROM distinct_orders
LEFT JOIN (SELECT driver_id, min(driver_name) AS driver_name FROM dim_drivers GROUP BY ALL) USING (driver_id)
WHERE status = 'delivered' AND driver_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY driver_id, week_start, driver_name
