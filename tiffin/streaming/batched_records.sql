-- Every record with its micro-batch, one per arrival day, that batch's cutoff and whether the record is late.
WITH batches AS (
    SELECT arrived_at::DATE AS batch_day,
        (row_number() OVER (ORDER BY batch_day) - 1)::INTEGER AS batch_no,
        date_trunc('millisecond', max(max(order_date)) OVER (
            ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        )) - INTERVAL 10 MINUTE AS cutoff
    FROM decoded_records
    GROUP BY batch_day
)
SELECT *, coalesce(order_date <= cutoff, false) AS is_late
FROM decoded_records JOIN batches ON arrived_at::DATE = batch_day
