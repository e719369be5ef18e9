SELECT sequence_number, order_id,
    CASE WHEN order_id IS NULL OR order_date IS NULL THEN 'incomplete'
         WHEN customer_id IS NOT NULL
              AND NOT EXISTS (FROM dim_customers d WHERE d.customer_id = r.customer_id) THEN 'unknown_customer'
         WHEN restaurant_id IS NOT NULL
              AND NOT EXISTS (FROM dim_restaurants d WHERE d.restaurant_id = r.restaurant_id) THEN 'unknown_restaurant'
         WHEN driver_id IS NOT NULL
              AND NOT EXISTS (FROM dim_drivers d WHERE d.driver_id = r.driver_id) THEN 'unknown_driver'
         WHEN delivery_time NOT BETWEEN 15 AND 60 OR order_value NOT BETWEEN 10 AND 100
              OR delivery_fee NOT BETWEEN 2 AND 10 OR tip_amount NOT BETWEEN 0 AND 20 THEN 'out_of_range'
         WHEN status IN ('delivered', 'cancelled', 'processing', 'on the way') THEN 'accepted'
         ELSE 'bad_status' END AS verdict
FROM decoded_records r
