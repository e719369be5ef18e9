WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, customer_id) AS customer_orders FROM distinct_orders
)
SELECT restaurant_id, restaurant_rating, count(customer_orders) AS order_count,
    count(*) FILTER (status = 'cancelled') / nullif(order_count, 0) AS cancel_rate,
    coalesce(sum(order_value) FILTER (status = 'delivered'), 0)::DECIMAL(18, 2) AS revenue,
    avg(delivery_time) FILTER (status = 'delivered') AS mean_delivery_time,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (customer_orders > 1) AS repeat_customers
FROM (SELECT restaurant_id, min(restaurant_rating) AS restaurant_rating FROM dim_restaurants GROUP BY ALL)
LEFT JOIN visits USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id, restaurant_rating
