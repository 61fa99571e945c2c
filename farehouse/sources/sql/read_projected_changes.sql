SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, payment_type,
       trip_type, passenger_count, trip_distance, fare_amount, total_amount, year, month
FROM trip_changes
WHERE commit_version = (SELECT max(commit_version) FROM trip_changes)
