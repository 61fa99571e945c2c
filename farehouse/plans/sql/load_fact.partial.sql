SELECT trip_id, pickup.zone_id AS pickup_zone_id, dropoff.zone_id AS dropoff_zone_id,
       kind.trip_type_id, paid.payment_type_id, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, fare_amount, total_amount, extra_charge, trip_duration, average_speed,
       year, month
FROM fact_trips t
LEFT JOIN dim_zone pickup ON pickup.zone_id = t.pickup_zone_id
LEFT JOIN dim_zone dropoff ON dropoff.zone_id = t.dropoff_zone_id
LEFT JOIN dim_payment paid ON paid.payment_type_id = t.payment_id
LEFT JOIN dim_type kind ON kind.trip_type_id = t.trip_type_id
