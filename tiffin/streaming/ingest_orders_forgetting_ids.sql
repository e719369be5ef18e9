-- After an id's first record comes its first one in a batch that would drop the stored one as late, and so on.
WITH RECURSIVE stored AS (
    FROM ingested_records
    UNION ALL (
        SELECT next.*
        FROM stored JOIN batched_records next ON next.order_id IS NOT DISTINCT FROM stored.order_id
        WHERE stored.order_date <= next.cutoff AND NOT next.is_late
        QUALIFY row_number() OVER (PARTITION BY next.order_id ORDER BY next.arrived_at, next.sequence_number) = 1
    )
)
SELECT order_id, customer_id, restaurant_id, driver_id, order_date,
    delivery_time, order_value, delivery_fee, tip_amount, order_status, sequence_number
FROM stored
