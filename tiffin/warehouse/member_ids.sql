-- The distinct members of all three dimensions.
SELECT 'customer' AS member_kind, customer_id AS member_id FROM dim_customers WHERE customer_id IS NOT NULL
UNION SELECT 'restaurant', restaurant_id FROM dim_restaurants WHERE restaurant_id IS NOT NULL
UNION SELECT 'driver', driver_id FROM dim_drivers WHERE driver_id IS NOT NULL
