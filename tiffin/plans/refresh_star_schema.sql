WITH tables(table_name, member_kind, columns) AS (
    VALUES
        ('dim_customers', 'customer', [
            'customer_id bigint', 'customer_name varchar(255)', 'customer_email varchar(255)',
            'customer_phone varchar(50)', 'customer_address varchar(500)', 'registration_date date']),
        ('dim_restaurants', 'restaurant', [
            'restaurant_id bigint', 'restaurant_name varchar(255)', 'cuisine_type varchar(100)',
            'restaurant_address varchar(500)', 'restaurant_rating decimal(3,1)']),
        ('dim_drivers', 'driver', [
            'driver_id bigint', 'driver_name varchar(255)', 'driver_phone varchar(50)',
            'driver_vehicle_type varchar(50)', 'vehicle_id varchar(50)', 'driver_rating decimal(3,1)']),
        ('fact_orders', NULL, [
            'order_id bigint', 'customer_id bigint dim_customers', 'restaurant_id bigint dim_restaurants',
            'driver_id bigint dim_drivers', 'order_date timestamp_ntz', 'delivery_time int', 'order_value decimal(8,2)',
            'delivery_fee decimal(8,2)', 'tip_amount decimal(8,2)', 'order_status varchar(50)'])
), declared AS (
    SELECT table_name, member_kind, string_split(unnest(columns), ' ') AS words,
        generate_subscripts(columns, 1)::INTEGER AS column_no
    FROM tables
)
SELECT table_name, words[1] AS column_name, column_no, words[2] AS declared_type, column_no = 1 AS is_primary_key,
    words[3] AS refers_to, count(line_no) AS table_rows, count(fields[column_no]) AS filled_rows
FROM declared LEFT JOIN (FROM checked_lines WHERE file_is_sound) USING (member_kind)
GROUP BY table_name, words, column_no
