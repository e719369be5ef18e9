-- The good lines of the extract of delivery drivers, typed.
SELECT TRY_CAST(fields[1] AS BIGINT) AS driver_id, fields[2] AS driver_name, fields[3] AS driver_phone,
    fields[4] AS driver_vehicle_type, fields[5] AS vehicle_id, TRY_CAST(fields[6] AS DECIMAL(3, 1)) AS driver_rating,
    file_name, line_no, file_is_sound
FROM checked_lines
WHERE member_kind = 'driver' AND reason IS NULL
