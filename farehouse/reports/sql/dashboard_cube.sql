SELECT grouping(period, borough, payment_type, trip_type)::INTEGER AS rolled_up,
       period, borough, payment_type, trip_type, count(*) AS trips, sum(fare) AS fare_revenue,
       sum(revenue) AS total_revenue, avg(trip_distance) AS avg_distance_km
FROM (SELECT *, year * 100 + month AS period FROM fact_trips)
LEFT JOIN dim_zone ON zone_id = pickup_zone_id
LEFT JOIN dim_payment ON payment_type_id = payment_id
LEFT JOIN dim_type USING (trip_type_id)
GROUP BY CUBE (period, borough, payment_type, trip_type)
HAVING count(*) > 0
