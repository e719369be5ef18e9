-- The distinct fact rows, with their normalised status, their week, their cuisine and their vehicle type.
SELECT *, lower(trim(order_status, ' ')) AS status, date_trunc('week', order_date)::DATE AS week_start
FROM (SELECT DISTINCT * FROM fact_orders)
LEFT JOIN (SELECT restaurant_id, min(cuisine_type) AS cuisine_type FROM dim_restaurants GROUP BY ALL)
    USING (restaurant_id)
LEFT JOIN (SELECT driver_id, min(driver_vehicle_type) AS driver_vehicle_type FROM dim_drivers GROUP BY ALL)
    USING (driver_id)
