WITH trip_keys AS (
    SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, payment_type,
           trip_type, passenger_count, trip_distance, fare_amount, total_amount
    FROM trip_records
), whole_trip_keys AS (
    SELECT * FROM trip_keys WHERE COLUMNS(*) IS NOT NULL
), counts AS (
    SELECT 'trip_records' AS table_name, count(*) AS checked_rows,
           (SELECT count(*) FROM whole_trip_keys) AS filled,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM whole_trip_keys)) AS different
    FROM trip_keys
    UNION ALL
    SELECT 'load_control', count(*), count(year || month),
           count(DISTINCT (year, month)) FILTER (year || month IS NOT NULL)
    FROM load_control
    UNION ALL
    SELECT 'zone_lookup', count(*), count(zone_id), count(DISTINCT edition || ':' || zone_id)
    FROM zone_rows
    UNION ALL
    SELECT 'payment_lookup', count(*), count(payment_type_id),
           count(DISTINCT edition || ':' || payment_type_id)
    FROM payment_rows
    UNION ALL
    SELECT 'trip_type_lookup', count(*), count(trip_type_id),
           count(DISTINCT edition || ':' || trip_type_id)
    FROM trip_type_rows
), rules AS (
    SELECT table_name, 'not_null' AS rule, checked_rows, checked_rows - filled AS violations
    FROM counts
    UNION ALL SELECT table_name, 'unique', checked_rows, filled - different FROM counts
)
SELECT *, violations = 0 AS passed FROM rules
