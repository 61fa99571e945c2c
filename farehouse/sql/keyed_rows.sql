-- Every row of the three trip tables: its raw columns, standard columns, validity and content key.
WITH delivered AS (
    SELECT 'records' AS origin, * FROM trip_records
    UNION ALL BY NAME SELECT 'reissues' AS origin, * FROM trip_reissues
    UNION ALL BY NAME SELECT 'changes' AS origin, * FROM trip_changes
), standardized AS (
    SELECT *,
           lpep_pickup_datetime AS pickup_datetime,
           lpep_dropoff_datetime AS dropoff_datetime,
           pulocationid AS pickup_zone_id,
           dolocationid AS dropoff_zone_id,
           TRY_CAST(payment_type AS INTEGER) AS payment_id,
           TRY_CAST(trip_type AS INTEGER) AS trip_type_id,
           TRY_CAST(passenger_count AS INTEGER) AS passengers,
           -- Doubles as the JVM prints them: 14.0, NaN, 1.0E-4, 1.25E7.
           list_transform([trip_distance, fare_amount, total_amount], lambda x: CASE
               WHEN x IS NULL THEN ''
               WHEN isnan(x) THEN 'NaN'
               WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
               WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
               ELSE if(printf('%.1e', x)::DOUBLE = x,
                       split_part(printf('%.1e', x), 'e', 1),
                       if(x < 0, '-', '') || regexp_replace(
                           trim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0'),
                           '^(.)', '\1.'))
                   || 'E' || split_part(printf('%.15e', x), 'e', 2)::INTEGER
           END) AS amounts
    FROM delivered
)
SELECT * EXCLUDE (amounts, passengers) REPLACE (passengers AS passenger_count),
       sha256(concat(pickup_datetime, '||', dropoff_datetime, '||', pickup_zone_id, '||',
                     dropoff_zone_id, '||', payment_id, '||', trip_type_id, '||', passengers, '||',
                     array_to_string(amounts, '||'))) AS deterministic_hash_key,
       (dropoff_datetime > pickup_datetime
        AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
        AND payment_id IS NOT NULL AND trip_type_id IS NOT NULL
        AND passengers > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
       ) IS TRUE AS is_valid
FROM standardized
