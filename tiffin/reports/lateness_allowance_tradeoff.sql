WITH marked AS (
    SELECT order_id, order_date, max(order_date) OVER (
        ORDER BY arrived_at, sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM decoded_records
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
), judged AS (
    SELECT allowance_minutes, order_id, coalesce(order_date <= mark - to_minutes(allowance_minutes), false) AS is_late
    FROM (SELECT unnest([1, 10, 60, 360, 1440, 10080, 43200]) AS allowance_minutes) LEFT JOIN marked ON true
)
SELECT allowance_minutes, count(order_id) AS record_count, count(DISTINCT order_id) AS order_count,
    count(*) FILTER (is_late) AS late_records,
    order_count - count(DISTINCT order_id) FILTER (NOT is_late) AS lost_orders,
    lost_orders / nullif(order_count, 0) AS lost_share
FROM judged
GROUP BY allowance_minutes
