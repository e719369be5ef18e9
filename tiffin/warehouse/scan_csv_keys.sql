WITH key_names(member_kind, key_name) AS (
    VALUES ('customer', 'CustomerID'), ('restaurant', 'RestaurantID'), ('driver', 'DriverID')
), headers AS (
    SELECT member_kind, file_name, list_position(fields, key_name) AS place
    FROM split_lines JOIN key_names USING (member_kind)
    WHERE line_no = 1
)
SELECT member_kind, TRY_CAST(regexp_extract(fields[place], '^[+-]?\d+$') AS BIGINT) AS member_id
FROM split_lines JOIN headers USING (member_kind, file_name)
WHERE line_no > 1 AND member_id IS NOT NULL
