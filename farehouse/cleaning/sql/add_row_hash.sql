SELECT deterministic_hash_key, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id,
       payment_id, trip_type_id, passenger_count, trip_distance, fare_amount, total_amount,
       year, month
FROM keyed_rows
WHERE origin = 'records'
