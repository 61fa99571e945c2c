SELECT year, month,
       row_number() OVER (PARTITION BY year, month
                          ORDER BY count(*) DESC, pickup_zone_id, dropoff_zone_id)::INTEGER
           AS place,
       pickup_zone_id, dropoff_zone_id, pickup.zone1 AS pickup_zone, dropoff.zone1 AS dropoff_zone,
       count(*) AS trips, sum(revenue) AS total_revenue
FROM fact_trips
JOIN dim_zone pickup ON pickup.zone_id = pickup_zone_id
JOIN dim_zone dropoff ON dropoff.zone_id = dropoff_zone_id
GROUP BY year, month, pickup_zone_id, dropoff_zone_id, pickup_zone, dropoff_zone
QUALIFY place <= 10
