WITH loaded AS (
    FROM dim_restaurants
    WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id ORDER BY restaurant_name, cuisine_type, restaurant_address, restaurant_rating
    ) = 1
), extracted AS (
    SELECT * EXCLUDE (file_name, line_no, file_is_sound) FROM restaurant_lines
    WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, DATE '2025-11-27' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM (FROM loaded INTERSECT FROM extracted)
UNION ALL SELECT *, DATE '2025-11-27', DATE '2025-12-07', false FROM (FROM loaded EXCEPT FROM extracted)
UNION ALL SELECT *, DATE '2025-12-07', NULL, true FROM (FROM extracted EXCEPT FROM loaded)
