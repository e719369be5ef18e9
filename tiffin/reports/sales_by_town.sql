WITH addresses AS (
    SELECT 'restaurant' AS kind, restaurant_id AS member_id, min(restaurant_address) AS address
    FROM dim_restaurants GROUP BY ALL
    UNION ALL SELECT 'customer', customer_id, min(customer_address) FROM dim_customers GROUP BY ALL
), places AS (
    SELECT kind, member_id, nullif(
        regexp_extract(trim(address, ' '), ', ([^,]+), ([A-Z]{2}) [0-9]{5}$', ['town', 'state']),
        {'town': '', 'state': ''}
    ) AS place
    FROM addresses
)
SELECT seller.place.state AS state, seller.place.town AS town, count(*) AS order_count,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT restaurant_id) AS restaurant_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (seller.place <> buyer.place) AS outside_orders
FROM distinct_orders
LEFT JOIN places seller ON seller.kind = 'restaurant' AND seller.member_id = restaurant_id
LEFT JOIN places buyer ON buyer.kind = 'customer' AND buyer.member_id = customer_id
WHERE status = 'delivered'
GROUP BY 1, 2
