SELECT pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, count(*) AS trips,
       sum(revenue) AS total_revenue, avg(trip_duration) AS avg_duration,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup.borough) AS origin_share
FROM fact_trips
LEFT JOIN dim_zone pickup ON pickup.zone_id = pickup_zone_id
LEFT JOIN dim_zone dropoff ON dropoff.zone_id = dropoff_zone_id
GROUP BY pickup.borough, dropoff.borough
