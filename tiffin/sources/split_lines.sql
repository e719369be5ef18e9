-- The header and the data lines of all three extracts, each with the list of its unquoted fields.
SELECT *,
    [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT 'customer' AS member_kind, * FROM customer_csv
    UNION ALL SELECT 'restaurant', * FROM restaurant_csv
    UNION ALL SELECT 'driver', * FROM driver_csv
)
WHERE trim(line_text, ' ') <> ''
