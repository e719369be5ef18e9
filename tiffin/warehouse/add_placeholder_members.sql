WITH pooled AS (
    SELECT member_kind, member_id, order_date FROM fact_mentions
    UNION ALL
    SELECT unnest(['customer', 'restaurant', 'driver']), unnest([customer_id, restaurant_id, driver_id]), order_date
    FROM decoded_records
)
SELECT member_kind, member_id, 'Unknown' AS member_name, count(*) AS mention_count, min(order_date) AS first_order_date
FROM pooled ANTI JOIN member_ids USING (member_kind, member_id)
WHERE member_id IS NOT NULL
GROUP BY member_kind, member_id
