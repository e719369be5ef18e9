-- Every data line with its first fault, if any, and whether its whole file is free of faults.
WITH declared(member_kind, place, column_name, fault, max_length) AS (
    VALUES
        ('customer', 1, 'customer_id', 'bad_id', NULL),
        ('customer', 2, 'customer_name', 'too_long', 255),
        ('customer', 3, 'customer_email', 'too_long', 255),
        ('customer', 4, 'customer_phone', 'too_long', 50),
        ('customer', 5, 'customer_address', 'too_long', 500),
        ('customer', 6, 'registration_date', 'bad_date', NULL),
        ('restaurant', 1, 'restaurant_id', 'bad_id', NULL),
        ('restaurant', 2, 'restaurant_name', 'too_long', 255),
        ('restaurant', 3, 'cuisine_type', 'too_long', 100),
        ('restaurant', 4, 'restaurant_address', 'too_long', 500),
        ('restaurant', 5, 'restaurant_rating', 'bad_rating', NULL),
        ('driver', 1, 'driver_id', 'bad_id', NULL),
        ('driver', 2, 'driver_name', 'too_long', 255),
        ('driver', 3, 'driver_phone', 'too_long', 50),
        ('driver', 4, 'driver_vehicle_type', 'too_long', 50),
        ('driver', 5, 'vehicle_id', 'too_long', 50),
        ('driver', 6, 'driver_rating', 'bad_rating', NULL)
), cells AS (
    SELECT *,
        fields[place] AS text,
        text IS NOT NULL AND CASE fault
            WHEN 'bad_id' THEN TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS BIGINT) IS NULL
            WHEN 'bad_date' THEN TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
            WHEN 'bad_rating' THEN TRY_CAST(regexp_extract(text, '^[+-]?[\d.]+$') AS DECIMAL(3, 1)) IS NULL
            ELSE length(text) > max_length
        END AS is_faulty
    FROM split_lines JOIN declared USING (member_kind)
    WHERE line_no > 1
), lines AS (
    SELECT member_kind, file_name, line_no, line_text, fields,
        len(fields)::INTEGER AS field_count,
        CASE WHEN field_count <> count(*) THEN 'wrong_field_count'
             ELSE arg_min(fault, place) FILTER (is_faulty) END AS reason,
        CASE WHEN field_count = count(*) THEN arg_min(column_name, place) FILTER (is_faulty) END AS column_name
    FROM cells
    GROUP BY member_kind, file_name, line_no, line_text, fields
)
SELECT *, count(reason) OVER (PARTITION BY member_kind, file_name) = 0 AS file_is_sound FROM lines
