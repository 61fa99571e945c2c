SELECT isodow(pickup_datetime)::INTEGER AS weekday, hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
       sum(trip_distance) / (sum(trip_duration) / 60) AS speed_kmh,
       avg(extra_charge) FILTER (isfinite(extra_charge)) AS avg_extra_charge
FROM fact_trips
GROUP BY ALL
