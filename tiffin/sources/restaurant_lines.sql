-- The good lines of the restaurant extract, typed.
SELECT TRY_CAST(fields[1] AS BIGINT) AS restaurant_id, fields[2] AS restaurant_name, fields[3] AS cuisine_type,
    fields[4] AS restaurant_address, TRY_CAST(fields[5] AS DECIMAL(3, 1)) AS restaurant_rating,
    file_name, line_no, file_is_sound
FROM checked_lines
WHERE member_kind = 'restaurant' AND reason IS NULL
