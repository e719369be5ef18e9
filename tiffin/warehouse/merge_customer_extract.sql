WITH incoming AS (
    SELECT * EXCLUDE (file_name, line_no, file_is_sound) FROM customer_lines
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
), differing AS (
    FROM dim_customers EXCEPT FROM incoming
)
SELECT *,
    CASE WHEN customer_id IN (SELECT customer_id FROM differing) THEN 'updated'
         WHEN customer_id IN (SELECT customer_id FROM dim_customers) THEN 'unchanged'
         ELSE 'inserted' END AS outcome
FROM incoming
UNION ALL
SELECT *, 'kept' FROM dim_customers ANTI JOIN incoming USING (customer_id)
