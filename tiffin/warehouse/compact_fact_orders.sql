SELECT *, count(*) OVER (PARTITION BY order_id) AS source_rows
FROM fact_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date,
        CASE lower(trim(order_status, ' '))
            WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 3 WHEN 'on the way' THEN 2 WHEN 'processing' THEN 1 ELSE 0
        END DESC,
        customer_id, restaurant_id, driver_id, delivery_time, order_value, delivery_fee, tip_amount, order_status
) = 1
