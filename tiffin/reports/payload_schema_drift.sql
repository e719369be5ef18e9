WITH agreed AS (
    SELECT unnest([
        'OrderID', 'CustomerID', 'RestaurantID', 'DriverID', 'OrderDate',
        'DeliveryTime', 'OrderValue', 'DeliveryFee', 'TipAmount', 'OrderStatus'
    ]) AS meant_name
)
SELECT json_name, meant_name, count(*) AS record_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT arrived_at, unnest(list_distinct(json_keys(doc))) AS json_name FROM decoded_records)
LEFT JOIN agreed ON lower(json_name) = lower(meant_name)
WHERE json_name IS DISTINCT FROM meant_name
GROUP BY ALL
