WITH faults AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN (doc ->> 'OrderID') IS NOT NULL AND order_id IS NULL THEN 'OrderID' END,
        CASE WHEN (doc ->> 'CustomerID') IS NOT NULL AND customer_id IS NULL THEN 'CustomerID' END,
        CASE WHEN (doc ->> 'RestaurantID') IS NOT NULL AND restaurant_id IS NULL THEN 'RestaurantID' END,
        CASE WHEN (doc ->> 'DriverID') IS NOT NULL AND driver_id IS NULL THEN 'DriverID' END,
        CASE WHEN (doc ->> 'OrderDate') IS NOT NULL AND order_date IS NULL THEN 'OrderDate' END,
        CASE WHEN (doc ->> 'DeliveryTime') IS NOT NULL AND delivery_time IS NULL THEN 'DeliveryTime' END,
        CASE WHEN (doc ->> 'OrderValue') IS NOT NULL AND order_value IS NULL THEN 'OrderValue' END,
        CASE WHEN (doc ->> 'DeliveryFee') IS NOT NULL AND delivery_fee IS NULL THEN 'DeliveryFee' END,
        CASE WHEN (doc ->> 'TipAmount') IS NOT NULL AND tip_amount IS NULL THEN 'TipAmount' END
    ), '') AS bad_fields
    FROM decoded_records
)
SELECT sequence_number, shard_no, arrived_at,
    CASE WHEN octet_length(payload) = 0 THEN 'empty'
         WHEN doc IS NULL THEN 'bad_document'
         WHEN bad_fields IS NOT NULL THEN 'bad_field'
         WHEN order_id IS NULL THEN 'no_order_id' END AS reason,
    bad_fields, octet_length(payload)::INTEGER AS payload_bytes
FROM faults
WHERE reason IS NOT NULL
