WITH pooled AS (
    SELECT order_id, customer_id, restaurant_id, order_date, true AS is_stored FROM fact_orders
    UNION SELECT order_id, customer_id, restaurant_id, order_date, false FROM decoded_records
)
SELECT order_id, count(DISTINCT (customer_id, restaurant_id, order_date)) AS order_count,
    count(*) FILTER (is_stored) AS stored_orders, count(*) FILTER (NOT is_stored) AS streamed_orders,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM pooled
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY order_id
HAVING order_count > 1
