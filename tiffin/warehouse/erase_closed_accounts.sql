WITH cells AS (
    SELECT unnest(fields) AS cell FROM split_lines WHERE member_kind = 'customer' AND line_no > 1
), mentioned AS (
    SELECT unnest([regexp_extract(cell, '^\D*(\d+)$', 1), regexp_extract(cell, '^\D*(-\d+)$', 1)]) AS number
    FROM cells
    WHERE cell IS NOT NULL
), closed AS (
    SELECT customer_id FROM dim_customers
    WHERE customer_id::VARCHAR NOT IN (FROM mentioned) AND customer_id IS NOT NULL AND EXISTS (FROM cells)
)
SELECT 'dim_customers' AS table_name, customer_id AS row_key, customer_id, NULL::DECIMAL(8, 2) AS order_value
FROM dim_customers ANTI JOIN closed USING (customer_id)
UNION ALL
SELECT 'fact_orders', order_id, CASE WHEN customer_id NOT IN (FROM closed) THEN customer_id END, order_value
FROM fact_orders
UNION ALL
SELECT 'order_records', sequence_number, customer_id, order_value
FROM decoded_records ANTI JOIN closed USING (customer_id)
