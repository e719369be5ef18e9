WITH old_rows AS (
    SELECT 'customer' AS member_kind, customer_id AS member_id, to_json(t) AS content FROM dim_customers t
    UNION SELECT 'restaurant', restaurant_id, to_json(t) FROM dim_restaurants t
    UNION SELECT 'driver', driver_id, to_json(t) FROM dim_drivers t
), new_rows AS (
    SELECT 'customer' AS member_kind, customer_id AS member_id, to_json(t) AS content
    FROM (SELECT * EXCLUDE (file_name, line_no, file_is_sound) FROM customer_lines WHERE file_is_sound) t
    UNION SELECT 'restaurant', restaurant_id, to_json(t)
    FROM (SELECT * EXCLUDE (file_name, line_no, file_is_sound) FROM restaurant_lines WHERE file_is_sound) t
    UNION SELECT 'driver', driver_id, to_json(t)
    FROM (SELECT * EXCLUDE (file_name, line_no, file_is_sound) FROM driver_lines WHERE file_is_sound) t
)
SELECT member_kind, member_id,
    CASE WHEN old_set IS NULL THEN 'added' WHEN new_set IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(uses, 0) AS fact_rows
FROM (SELECT member_kind, member_id, list(content ORDER BY content) AS old_set FROM old_rows GROUP BY ALL)
FULL JOIN (SELECT member_kind, member_id, list(content ORDER BY content) AS new_set FROM new_rows GROUP BY ALL)
    USING (member_kind, member_id)
LEFT JOIN (SELECT member_kind, member_id, count(*) AS uses FROM fact_mentions GROUP BY ALL)
    USING (member_kind, member_id)
WHERE member_id IS NOT NULL AND old_set IS DISTINCT FROM new_set
