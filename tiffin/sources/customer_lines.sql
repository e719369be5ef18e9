-- The good lines of the customer extract, typed.
SELECT TRY_CAST(fields[1] AS BIGINT) AS customer_id, fields[2] AS customer_name, fields[3] AS customer_email,
    fields[4] AS customer_phone, fields[5] AS customer_address, TRY_CAST(fields[6] AS DATE) AS registration_date,
    file_name, line_no, file_is_sound
FROM checked_lines
WHERE member_kind = 'customer' AND reason IS NULL
