-- The first record of each order id in order of arrival; all null ids are one key.
SELECT * FROM decoded_records
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, sequence_number) = 1
