WITH moves AS (
    SELECT restaurant_id, unnest([order_date, order_date + to_minutes(delivery_time)]) AS instant,
        unnest([1, -1]) AS step
    FROM distinct_orders
    WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL AND delivery_time > 0
        AND status IS DISTINCT FROM 'cancelled'
), levels AS (
    SELECT restaurant_id, instant, count(*) FILTER (step = 1) AS started,
        sum(sum(step)) OVER timeline AS open_orders,
        epoch_us(lead(instant) OVER timeline) - epoch_us(instant) AS micros
    FROM moves
    GROUP BY restaurant_id, instant
    WINDOW timeline AS (PARTITION BY restaurant_id ORDER BY instant)
)
SELECT restaurant_id, sum(started)::BIGINT AS order_count, max(open_orders)::BIGINT AS peak_open,
    first(instant ORDER BY open_orders DESC, instant) AS peak_at,
    sum(micros) FILTER (open_orders > 0) / 1e6 AS busy_seconds
FROM levels
GROUP BY restaurant_id
