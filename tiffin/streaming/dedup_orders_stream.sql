SELECT order_id, customer_id, restaurant_id, driver_id, order_date,
    delivery_time, order_value, delivery_fee, tip_amount, order_status, sequence_number
FROM first_records
