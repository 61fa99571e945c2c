SELECT trip_id, year, month, pickup_datetime, trip_distance, fare_amount, total_amount,
       pickup.borough AS pickup_borough, pickup.zone1 AS pickup_zone,
       pickup.service_zone AS pickup_service_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone1 AS dropoff_zone,
       dropoff.service_zone AS dropoff_service_zone,
       payment_type, trip_type
FROM fact_trips t
LEFT JOIN dim_zone pickup ON pickup.zone_id = t.pickup_zone_id
LEFT JOIN dim_zone dropoff ON dropoff.zone_id = t.dropoff_zone_id
LEFT JOIN dim_payment paid ON paid.payment_type_id = t.payment_id
LEFT JOIN dim_type kind ON kind.trip_type_id = t.trip_type_id
