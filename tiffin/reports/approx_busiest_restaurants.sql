WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, restaurant_id, count(*) AS estimated_rows
    FROM fact_orders
    WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY estimated_rows DESC, restaurant_id)::INTEGER AS rank_no,
    restaurant_id, estimated_rows, sum(estimated_rows) OVER (PARTITION BY week_start)::BIGINT AS week_rows
FROM weekly
QUALIFY rank_no <= 20
