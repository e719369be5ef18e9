WITH members AS (
    FROM (FROM restaurant_snapshots UNION ALL SELECT *, DATE '2025-11-27' FROM dim_restaurants)
    WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, snapshot_date
        ORDER BY restaurant_name, cuisine_type, restaurant_address, restaurant_rating
    ) = 1
), breaks AS (
    -- For each distinct row of a restaurant, the extracts that do not hold it.
    SELECT members.* REPLACE (day AS snapshot_date) FROM members, (SELECT DISTINCT snapshot_date AS day FROM members)
    EXCEPT FROM members
), ended AS (
    SELECT *, (
        SELECT min(b.snapshot_date) FROM breaks b
        WHERE b.restaurant_id = m.restaurant_id AND b.snapshot_date > m.snapshot_date
            AND (b.restaurant_name, b.cuisine_type, b.restaurant_address, b.restaurant_rating)
                IS NOT DISTINCT FROM (m.restaurant_name, m.cuisine_type, m.restaurant_address, m.restaurant_rating)
    ) AS valid_to
    FROM members m
), versions AS (
    SELECT * EXCLUDE (snapshot_date), min(snapshot_date) AS valid_from FROM ended GROUP BY ALL
)
SELECT o.*, restaurant_name, cuisine_type, restaurant_address, restaurant_rating, valid_from, valid_to
FROM (SELECT DISTINCT * FROM fact_orders) o
LEFT JOIN versions v ON v.restaurant_id = o.restaurant_id
    AND valid_from <= order_date::DATE AND order_date::DATE < coalesce(valid_to, 'infinity')
