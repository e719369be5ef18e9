WITH sightings AS (
    SELECT order_id, status, cuisine_type,
        time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM decoded_records
    LEFT JOIN (SELECT restaurant_id, min(cuisine_type) AS cuisine_type FROM dim_restaurants GROUP BY ALL)
        USING (restaurant_id)
    WHERE order_id IS NOT NULL
)
SELECT window_start, cuisine_type, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_count,
    cancelled_count / order_count AS cancel_rate
FROM sightings
GROUP BY window_start, cuisine_type
