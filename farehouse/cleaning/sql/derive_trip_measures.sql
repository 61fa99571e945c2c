SELECT lpep_pickup_datetime, lpep_dropoff_datetime, miles, fare_amount, total_amount,
       trip_distance AS distance_km, trip_duration, average_speed, extra_charge
FROM measured_rows
WHERE origin = 'records'
