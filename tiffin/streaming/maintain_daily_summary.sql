SELECT restaurant_id, order_date::DATE AS order_day, count(*) AS order_count,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS total_value,
    coalesce(sum(delivery_fee), 0)::DECIMAL(18, 2) AS total_fees,
    coalesce(sum(tip_amount), 0)::DECIMAL(18, 2) AS total_tips
FROM (
    SELECT DISTINCT * FROM fact_orders
    UNION ALL BY NAME
    SELECT * FROM first_records ANTI JOIN fact_orders USING (order_id) WHERE order_id IS NOT NULL
)
WHERE order_date IS NOT NULL
GROUP BY ALL
