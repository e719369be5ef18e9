SELECT order_date::DATE AS order_day, count(*) AS order_count,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS total_value,
    count(o.customer_id) - count(c.customer_id) AS unknown_customer_orders,
    count(o.restaurant_id) - count(r.restaurant_id) AS unknown_restaurant_orders,
    count(o.driver_id) - count(d.driver_id) AS unknown_driver_orders
FROM ingested_records o
LEFT JOIN (SELECT DISTINCT customer_id FROM customer_lines WHERE file_is_sound) c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT restaurant_id FROM restaurant_lines WHERE file_is_sound) r
    ON o.restaurant_id = r.restaurant_id
LEFT JOIN (SELECT DISTINCT driver_id FROM driver_lines WHERE file_is_sound) d ON o.driver_id = d.driver_id
GROUP BY order_day
