-- One row for each member that a fact row names.
SELECT * FROM (
    SELECT unnest(['customer', 'restaurant', 'driver']) AS member_kind,
        unnest([customer_id, restaurant_id, driver_id]) AS member_id, order_id, order_date
    FROM fact_orders
)
WHERE member_id IS NOT NULL
