WITH trips AS (
    SELECT DISTINCT driver_id, order_id, order_date FROM decoded_records
    WHERE driver_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
), breaks AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY driver_id ORDER BY order_date) + INTERVAL 2 HOUR AS rested
    FROM trips
), numbered AS (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY driver_id ORDER BY order_date) AS shift_no FROM breaks
)
SELECT driver_id, min(order_date) AS shift_start, max(order_date) AS shift_end, count(*) AS trip_count
FROM numbered
GROUP BY driver_id, shift_no
