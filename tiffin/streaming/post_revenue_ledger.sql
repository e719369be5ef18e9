WITH stages(status, stage) AS (
    VALUES ('processing', 1), ('on the way', 2), ('delivered', 3), ('cancelled', 3)
), counted AS (
    SELECT *, CASE WHEN status <> 'cancelled' THEN {
        'restaurant_id': restaurant_id,
        'amount': coalesce(order_value, 0) + coalesce(delivery_fee, 0) + coalesce(tip_amount, 0)
    } END AS charge
    FROM decoded_records JOIN stages USING (status)
    WHERE order_id IS NOT NULL
    QUALIFY stage = max(stage) OVER (PARTITION BY order_id ORDER BY arrived_at, sequence_number)
), changes AS (
    SELECT *, lag(charge) OVER (PARTITION BY order_id ORDER BY arrived_at, sequence_number) AS previous
    FROM counted
    QUALIFY charge IS DISTINCT FROM previous
), entries AS (
    SELECT *, 'reversal' AS entry_kind, previous AS posted, -1 AS sign FROM changes
    UNION ALL SELECT *, 'booking', charge, 1 FROM changes
)
SELECT sequence_number, entry_kind, order_id, arrived_at, posted.restaurant_id AS restaurant_id,
    (sign * posted.amount)::DECIMAL(10, 2) AS amount
FROM entries
WHERE posted IS NOT NULL
