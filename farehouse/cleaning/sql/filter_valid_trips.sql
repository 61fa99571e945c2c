SELECT * FROM trip_records
WHERE lpep_dropoff_datetime > lpep_pickup_datetime
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND TRY_CAST(payment_type AS INTEGER) IS NOT NULL AND TRY_CAST(trip_type AS INTEGER) IS NOT NULL
  AND TRY_CAST(passenger_count AS INTEGER) > 0
  AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
