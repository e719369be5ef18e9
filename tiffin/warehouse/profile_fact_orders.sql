WITH cells AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, unnest([
        {column_name: 'order_id', value: order_id::VARCHAR, valid: true},
        {column_name: 'customer_id', value: customer_id::VARCHAR, valid: true},
        {column_name: 'restaurant_id', value: restaurant_id::VARCHAR, valid: true},
        {column_name: 'driver_id', value: driver_id::VARCHAR, valid: true},
        {column_name: 'order_date', value: order_date::VARCHAR, valid: true},
        {column_name: 'delivery_time', value: delivery_time::VARCHAR, valid: delivery_time BETWEEN 15 AND 60},
        {column_name: 'order_value', value: order_value::VARCHAR, valid: order_value BETWEEN 10 AND 100},
        {column_name: 'delivery_fee', value: delivery_fee::VARCHAR, valid: delivery_fee BETWEEN 2 AND 10},
        {column_name: 'tip_amount', value: tip_amount::VARCHAR, valid: tip_amount BETWEEN 0 AND 20},
        {column_name: 'order_status', value: order_status,
         valid: lower(trim(order_status, ' ')) IN ('delivered', 'cancelled', 'processing', 'on the way')}
    ], recursive := true)
    FROM fact_orders
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY week_start, column_name, value) AS frequency FROM cells
)
SELECT week_start, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, max(frequency) AS top_count, count(*) FILTER (NOT valid) AS invalid_count
FROM counted
GROUP BY week_start, column_name
