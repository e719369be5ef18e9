WITH loaded AS (
    FROM member_ids
    UNION SELECT member_kind, TRY_CAST(fields[1] AS BIGINT) FROM checked_lines WHERE reason IS NULL
), named AS (
    SELECT order_id, unnest(['customer', 'restaurant', 'driver']) AS member_kind,
        unnest([customer_id, restaurant_id, driver_id]) AS member_id
    FROM first_records
    WHERE order_id IS NOT NULL
), unresolved_before AS (
    SELECT order_id FROM named ANTI JOIN member_ids USING (member_kind, member_id) WHERE member_id IS NOT NULL
), unresolved_after AS (
    SELECT order_id FROM named ANTI JOIN loaded USING (member_kind, member_id) WHERE member_id IS NOT NULL
)
SELECT order_id, customer_id, restaurant_id, driver_id, order_date,
    delivery_time, order_value, delivery_fee, tip_amount, order_status,
    CASE WHEN order_id IN (FROM unresolved_after) THEN 'held'
         WHEN order_id IN (FROM unresolved_before) AND arrived_at < TIMESTAMP '2025-12-05' THEN 'released'
         ELSE 'direct' END AS outcome
FROM first_records
WHERE order_id IS NOT NULL
