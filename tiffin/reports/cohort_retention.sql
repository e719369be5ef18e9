WITH cohorts AS (
    SELECT customer_id, date_trunc('week', min(registration_date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM dim_customers
    WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_week, ((order_date::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM cohorts JOIN fact_orders USING (customer_id)
WHERE order_date >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
