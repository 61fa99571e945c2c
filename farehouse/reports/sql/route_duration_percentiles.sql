SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
       list(trip_duration ORDER BY trip_duration)[(trips + 1) // 2] AS median_minutes,
       list(trip_duration ORDER BY trip_duration)[(9 * trips + 9) // 10] AS p90_minutes,
       list(trip_distance ORDER BY trip_distance)[(trips + 1) // 2] AS median_km
FROM fact_trips
GROUP BY pickup_zone_id, dropoff_zone_id
