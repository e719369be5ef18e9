-- Every record with its payload as text, as a JSON object (doc) and as ten typed order fields.
WITH texts AS (
    SELECT *, TRY(decode(payload)) AS payload_text FROM order_records
), documents AS (
    SELECT *, CASE WHEN TRY(json_type(payload_text)) = 'OBJECT' THEN payload_text END AS doc FROM texts
), fields AS (
    SELECT *,
        TRY_CAST(regexp_extract(doc -> 'OrderID', '^-?\d+$') AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(doc -> 'CustomerID', '^-?\d+$') AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(doc -> 'RestaurantID', '^-?\d+$') AS BIGINT) AS restaurant_id,
        TRY_CAST(regexp_extract(doc -> 'DriverID', '^-?\d+$') AS BIGINT) AS driver_id,
        CASE WHEN regexp_full_match(doc ->> 'OrderDate', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
             THEN TRY_CAST(regexp_replace(doc ->> 'OrderDate', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
        END AS order_instant,
        make_timestamp(epoch_us(order_instant)) AS order_date,
        TRY_CAST(regexp_extract(doc -> 'DeliveryTime', '^-?\d+$') AS INTEGER) AS delivery_time,
        TRY_CAST(doc ->> 'OrderValue' AS DECIMAL(8, 2)) AS order_value,
        TRY_CAST(doc ->> 'DeliveryFee' AS DECIMAL(8, 2)) AS delivery_fee,
        TRY_CAST(doc ->> 'TipAmount' AS DECIMAL(8, 2)) AS tip_amount,
        doc ->> 'OrderStatus' AS order_status
    FROM documents
)
SELECT * EXCLUDE (order_instant), lower(trim(order_status, ' ')) AS status FROM fields
