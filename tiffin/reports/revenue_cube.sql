SELECT grouping(month_start, cuisine_type, driver_vehicle_type)::INTEGER AS rollup_level,
    month_start, cuisine_type, driver_vehicle_type,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(delivery_fee), 0)::DECIMAL(18, 2) AS fees,
    coalesce(sum(tip_amount), 0)::DECIMAL(18, 2) AS tips
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM distinct_orders WHERE status = 'delivered')
GROUP BY CUBE (month_start, cuisine_type, driver_vehicle_type)
HAVING order_count > 0
