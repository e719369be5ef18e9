WITH valued AS (
    SELECT *, (order_value * 100)::DOUBLE AS cents, median(cents) OVER (PARTITION BY restaurant_id) AS middle
    FROM distinct_orders
    WHERE restaurant_id IS NOT NULL AND order_value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY restaurant_id) >= 10
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY restaurant_id) AS deviation FROM valued
)
SELECT order_id, restaurant_id, order_date, order_value, middle / 100 AS median_value,
    deviation / 100 AS median_deviation
FROM spread
WHERE deviation > 0 AND abs(cents - middle) > 6 * deviation
