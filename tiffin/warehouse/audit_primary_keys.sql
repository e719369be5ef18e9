WITH keyed_rows AS (
    SELECT 'dim_customers' AS table_name, customer_id AS key_value, to_json(t) AS content FROM dim_customers t
    UNION ALL SELECT 'dim_restaurants', restaurant_id, to_json(t) FROM dim_restaurants t
    UNION ALL SELECT 'dim_drivers', driver_id, to_json(t) FROM dim_drivers t
    UNION ALL SELECT 'fact_orders', order_id, to_json(t) FROM fact_orders t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM keyed_rows
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
