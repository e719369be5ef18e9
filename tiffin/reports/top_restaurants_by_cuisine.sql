WITH weekly AS (
    SELECT week_start, cuisine_type, restaurant_id, coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS revenue
    FROM distinct_orders
    WHERE status = 'delivered' AND restaurant_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, cuisine_type,
    row_number() OVER (PARTITION BY week_start, cuisine_type ORDER BY revenue DESC, restaurant_id)::INTEGER AS rank_no,
    restaurant_id, revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY week_start, cuisine_type), 0) AS revenue_share
FROM weekly
QUALIFY rank_no <= 5
