WITH totals AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
        sum(coalesce(order_value, 0) + coalesce(delivery_fee, 0) + coalesce(tip_amount, 0))::DECIMAL(18, 2)
            AS total_spent
    FROM distinct_orders
    WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date < TIMESTAMP '2025-12-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS spending_score
FROM totals
