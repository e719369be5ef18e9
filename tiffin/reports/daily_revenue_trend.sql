WITH daily AS (
    SELECT order_date::DATE AS order_day, count(*) AS order_count,
        count(*) FILTER (status = 'delivered') AS delivered_count,
        count(*) FILTER (status = 'cancelled') AS cancelled_count,
        coalesce(sum(order_value) FILTER (status = 'delivered'), 0)::DECIMAL(18, 2) AS revenue
    FROM distinct_orders
    WHERE order_date IS NOT NULL
    GROUP BY order_day
)
SELECT *,
    (SELECT sum(revenue) FROM daily WHERE d.order_day - order_day BETWEEN 0 AND 6)::DECIMAL(18, 2) AS revenue_7d,
    (SELECT sum(revenue) FROM daily WHERE order_day <= d.order_day)::DECIMAL(18, 2) AS revenue_to_date,
    revenue / (SELECT nullif(revenue, 0) FROM daily WHERE order_day = d.order_day - 7) AS week_ratio
FROM daily d
