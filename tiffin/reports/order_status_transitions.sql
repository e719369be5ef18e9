WITH firsts AS (
    SELECT order_id, spelling, arrived_at, sequence_number
    FROM decoded_records
    JOIN (VALUES ('Processing'), ('On the way'), ('Delivered'), ('Cancelled')) known(spelling)
        ON status = lower(spelling)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY arrived_at, sequence_number) = 1
), moves AS (
    SELECT spelling AS from_status, lead(spelling) OVER history AS to_status,
        (epoch_us(lead(arrived_at) OVER history) - epoch_us(arrived_at)) / 1e6 AS elapsed
    FROM firsts
    WINDOW history AS (PARTITION BY order_id ORDER BY arrived_at, sequence_number)
)
SELECT from_status, to_status, count(*) AS move_count,
    move_count / sum(move_count) OVER (PARTITION BY from_status) AS move_share,
    avg(elapsed) AS mean_seconds, max(elapsed) AS max_seconds
FROM moves
GROUP BY from_status, to_status
