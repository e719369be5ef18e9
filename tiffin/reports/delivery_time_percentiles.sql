WITH sorted AS (
    SELECT driver_vehicle_type, hour(order_date)::INTEGER AS order_hour, count(*) AS delivery_count,
        avg(delivery_time) AS mean_minutes, list(delivery_time ORDER BY delivery_time) AS times
    FROM distinct_orders
    WHERE status = 'delivered' AND order_date IS NOT NULL AND delivery_time > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (times),
    times[(50 * delivery_count + 99) // 100] AS p50,
    times[(90 * delivery_count + 99) // 100] AS p90,
    times[(99 * delivery_count + 99) // 100] AS p99,
    times[-1] AS max_minutes
FROM sorted
