-- All published trips refined as one batch.
WITH batches AS (SELECT *, 1 AS batch FROM measured_rows WHERE origin = 'records' AND is_valid),
$outlier_chain
SELECT deterministic_hash_key, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id,
       payment_id, trip_type_id, passenger_count, trip_distance, fare_amount, total_amount,
       year, month, trip_duration, average_speed, extra_charge
FROM survivors
