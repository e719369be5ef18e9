WITH unwrapped AS (
    SELECT sequence_number,
        coalesce(doc, CASE WHEN TRY(json_array_length(payload_text)) = 1 THEN payload_text ->> 0 END) AS body
    FROM decoded_records
), sent AS (
    SELECT sequence_number, lower(name) AS name, arg_min(body ->> name, place) AS text
    FROM (SELECT *, unnest(json_keys(body)) AS name, generate_subscripts(json_keys(body), 1) AS place FROM unwrapped)
    GROUP BY ALL
), forgiving AS (
    SELECT sequence_number,
        TRY_CAST(regexp_extract(min(text) FILTER (name = 'orderid'), '^-?\d+$') AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(min(text) FILTER (name = 'customerid'), '^-?\d+$') AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(min(text) FILTER (name = 'restaurantid'), '^-?\d+$') AS BIGINT) AS restaurant_id,
        TRY_CAST(regexp_extract(min(text) FILTER (name = 'driverid'), '^-?\d+$') AS BIGINT) AS driver_id,
        make_timestamp(epoch_us(TRY_CAST(
            regexp_replace(min(text) FILTER (name = 'orderdate' AND text LIKE '%T%'), '(T[\d:.]+)$', '\1Z')
            AS TIMESTAMPTZ
        ))) AS order_date,
        TRY_CAST(regexp_extract(min(text) FILTER (name = 'deliverytime'), '^-?\d+$') AS INTEGER) AS delivery_time,
        TRY_CAST(min(text) FILTER (name = 'ordervalue') AS DECIMAL(8, 2)) AS order_value,
        TRY_CAST(min(text) FILTER (name = 'deliveryfee') AS DECIMAL(8, 2)) AS delivery_fee,
        TRY_CAST(min(text) FILTER (name = 'tipamount') AS DECIMAL(8, 2)) AS tip_amount,
        min(text) FILTER (name = 'orderstatus') AS order_status
    FROM sent
    GROUP BY sequence_number
)
SELECT sequence_number,
    coalesce(s.order_id, f.order_id) AS order_id,
    coalesce(s.customer_id, f.customer_id) AS customer_id,
    coalesce(s.restaurant_id, f.restaurant_id) AS restaurant_id,
    coalesce(s.driver_id, f.driver_id) AS driver_id,
    coalesce(s.order_date, f.order_date) AS order_date,
    coalesce(s.delivery_time, f.delivery_time) AS delivery_time,
    coalesce(s.order_value, f.order_value) AS order_value,
    coalesce(s.delivery_fee, f.delivery_fee) AS delivery_fee,
    coalesce(s.tip_amount, f.tip_amount) AS tip_amount,
    coalesce(s.order_status, f.order_status) AS order_status,
    concat_ws(',',
        CASE WHEN s.order_id IS NULL AND f.order_id IS NOT NULL THEN 'OrderID' END,
        CASE WHEN s.customer_id IS NULL AND f.customer_id IS NOT NULL THEN 'CustomerID' END,
        CASE WHEN s.restaurant_id IS NULL AND f.restaurant_id IS NOT NULL THEN 'RestaurantID' END,
        CASE WHEN s.driver_id IS NULL AND f.driver_id IS NOT NULL THEN 'DriverID' END,
        CASE WHEN s.order_date IS NULL AND f.order_date IS NOT NULL THEN 'OrderDate' END,
        CASE WHEN s.delivery_time IS NULL AND f.delivery_time IS NOT NULL THEN 'DeliveryTime' END,
        CASE WHEN s.order_value IS NULL AND f.order_value IS NOT NULL THEN 'OrderValue' END,
        CASE WHEN s.delivery_fee IS NULL AND f.delivery_fee IS NOT NULL THEN 'DeliveryFee' END,
        CASE WHEN s.tip_amount IS NULL AND f.tip_amount IS NOT NULL THEN 'TipAmount' END,
        CASE WHEN s.order_status IS NULL AND f.order_status IS NOT NULL THEN 'OrderStatus' END
    ) AS recovered_fields
FROM decoded_records s JOIN forgiving f USING (sequence_number)
WHERE recovered_fields <> ''
