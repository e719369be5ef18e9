SELECT member_kind, member_id AS missing_id, order_id, count(*) AS row_count
FROM fact_mentions ANTI JOIN member_ids USING (member_kind, member_id)
GROUP BY ALL
