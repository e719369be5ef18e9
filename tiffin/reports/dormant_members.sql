SELECT member_kind, member_id, max(order_date) FILTER (order_date < TIMESTAMP '2025-12-01') AS last_order_date,
    (DATE '2025-12-01' - last_order_date::DATE)::INTEGER AS idle_days
FROM member_ids LEFT JOIN fact_mentions USING (member_kind, member_id)
GROUP BY member_kind, member_id
HAVING last_order_date IS NULL OR last_order_date < TIMESTAMP '2025-11-03'
