WITH gaps AS (
    SELECT lag(id) OVER (ORDER BY id) + 1 AS first_id, id - 1 AS last_id
    FROM (SELECT DISTINCT order_id::HUGEINT AS id FROM fact_orders WHERE order_id IS NOT NULL)
    QUALIFY first_id <= last_id
)
SELECT first_id::BIGINT AS gap_start, last_id::BIGINT AS gap_end,
    TRY_CAST(last_id - first_id + 1 AS BIGINT) AS missing_ids, count(DISTINCT order_id) AS recoverable_ids
FROM gaps LEFT JOIN decoded_records ON order_id BETWEEN first_id AND last_id
GROUP BY first_id, last_id
