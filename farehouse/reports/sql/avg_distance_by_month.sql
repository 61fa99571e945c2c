SELECT year, month, count(*) AS trips, avg(trip_distance) AS avg_distance_km
FROM fact_trips
GROUP BY year, month
