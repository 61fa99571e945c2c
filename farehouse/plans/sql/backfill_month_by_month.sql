WITH batches AS (
    SELECT *, [year, month] AS batch FROM measured_rows WHERE origin = 'records' AND is_valid
),
$outlier_chain
SELECT deterministic_hash_key AS trip_id, year, month, pickup_datetime, dropoff_datetime,
       trip_distance, fare_amount, total_amount, trip_duration, average_speed, extra_charge
FROM survivors
QUALIFY row_number() OVER (PARTITION BY deterministic_hash_key ORDER BY year, month) = 1
