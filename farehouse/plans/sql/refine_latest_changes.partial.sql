WITH batches AS (
    SELECT *, commit_version = (SELECT max(commit_version) FROM trip_changes) AS batch
    FROM measured_rows
    WHERE origin = 'changes' AND change_type = 'insert' AND is_valid
),
$outlier_chain
SELECT deterministic_hash_key, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id,
       payment_id, trip_type_id, passenger_count, trip_distance, fare_amount, total_amount,
       year, month, trip_duration, average_speed, extra_charge, created_on
FROM survivors
QUALIFY bool_and(batch) OVER (PARTITION BY deterministic_hash_key)
