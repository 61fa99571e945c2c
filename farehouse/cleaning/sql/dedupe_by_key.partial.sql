SELECT deterministic_hash_key, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid,
       dolocationid, trip_distance, fare_amount, total_amount, year, month,
       count(*) OVER (PARTITION BY deterministic_hash_key) AS copies
FROM keyed_rows
WHERE origin = 'records'
QUALIFY row_number() OVER (PARTITION BY deterministic_hash_key ORDER BY year, month) = 1
