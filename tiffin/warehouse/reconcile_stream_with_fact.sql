WITH streamed AS (
    SELECT order_id, count(*) AS records, arg_min(sequence_number, (arrived_at, sequence_number)) AS first_sequence
    FROM decoded_records WHERE order_id IS NOT NULL GROUP BY order_id
), held AS (
    SELECT order_id, count(*) AS row_count, max(order_date) AS last_order_date
    FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id
), equal_rows AS (
    SELECT order_id, customer_id, restaurant_id, driver_id, order_date,
        delivery_time, order_value, delivery_fee, tip_amount, order_status
    FROM first_records
    INTERSECT SELECT * FROM fact_orders
)
SELECT order_id,
    CASE WHEN records IS NULL THEN 'fact_only'
         WHEN row_count IS NULL THEN 'stream_only'
         WHEN order_id IN (SELECT order_id FROM equal_rows) THEN 'equal'
         ELSE 'different' END AS finding,
    coalesce(records, 0) AS stream_records, coalesce(row_count, 0) AS fact_rows, first_sequence
FROM streamed FULL JOIN held USING (order_id)
WHERE records IS NOT NULL OR last_order_date >= (SELECT min(arrived_at) FROM order_records)
