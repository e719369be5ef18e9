WITH visits AS (
    SELECT restaurant_id, customer_id, count(*) OVER (PARTITION BY restaurant_id) AS customers
    FROM fact_orders
    WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY restaurant_id, customer_id
), pairs AS (
    SELECT a.restaurant_id, b.restaurant_id AS other_restaurant_id, count(*) AS shared_customers,
        shared_customers / (a.customers + b.customers - shared_customers) AS similarity
    FROM visits a JOIN visits b USING (customer_id)
    WHERE a.restaurant_id <> b.restaurant_id
    GROUP BY a.restaurant_id, b.restaurant_id, a.customers, b.customers
    HAVING shared_customers >= 3
)
SELECT restaurant_id,
    row_number() OVER (PARTITION BY restaurant_id ORDER BY similarity DESC, other_restaurant_id)::INTEGER AS rank_no,
    other_restaurant_id, shared_customers, similarity
FROM pairs
QUALIFY rank_no <= 5
