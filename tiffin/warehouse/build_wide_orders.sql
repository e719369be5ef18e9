SELECT o.*,
    (coalesce(order_value, 0) + coalesce(delivery_fee, 0) + coalesce(tip_amount, 0))::DECIMAL(10, 2) AS total_amount,
    customer_name, registration_date, restaurant_name, cuisine_type, restaurant_rating,
    driver_name, driver_vehicle_type, driver_rating
FROM (SELECT DISTINCT * FROM fact_orders) o
LEFT JOIN (SELECT min(COLUMNS(*)) FROM dim_customers GROUP BY customer_id) USING (customer_id)
LEFT JOIN (SELECT min(COLUMNS(*)) FROM dim_restaurants GROUP BY restaurant_id) USING (restaurant_id)
LEFT JOIN (SELECT min(COLUMNS(*)) FROM dim_drivers GROUP BY driver_id) USING (driver_id)
