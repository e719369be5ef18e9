WITH stages(status, stage) AS (
    VALUES ('processing', 1), ('on the way', 2), ('delivered', 3), ('cancelled', 3)
), best AS (
    SELECT r.*, coalesce(stage, 0) AS rank
    FROM decoded_records r LEFT JOIN stages USING (status)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rank DESC, arrived_at DESC, sequence_number DESC) = 1
), held AS (
    SELECT order_id, max(coalesce(stage, 0)) AS held_rank
    FROM fact_orders LEFT JOIN stages ON lower(trim(order_status, ' ')) = status
    GROUP BY order_id
), winners AS (
    SELECT order_id, customer_id, restaurant_id, driver_id, order_date,
        delivery_time, order_value, delivery_fee, tip_amount, order_status,
        CASE WHEN held_rank IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM best LEFT JOIN held USING (order_id)
    WHERE rank >= coalesce(held_rank, 0)
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM fact_orders ANTI JOIN winners USING (order_id)
