WITH batches AS (SELECT *, 1 AS batch FROM measured_rows WHERE origin = 'records' AND is_valid),
$outlier_chain, fates AS (
    SELECT DISTINCT deterministic_hash_key AS trip_id, pickup_zone_id, total_amount,
           CASE WHEN trip_id IN (SELECT deterministic_hash_key FROM survivors) THEN 'kept'
                WHEN trip_id IN (SELECT deterministic_hash_key FROM after_duration)
                    THEN 'average_speed'
                WHEN trip_id IN (SELECT deterministic_hash_key FROM after_distance)
                    THEN 'trip_duration'
                ELSE 'trip_distance' END AS fate
    FROM batches
)
SELECT borough, fate, count(*) AS trips,
       sum(if(isfinite(total_amount), total_amount, 0)) AS total_revenue,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY borough), 0) AS revenue_share
FROM fates LEFT JOIN dim_zone ON zone_id = pickup_zone_id
GROUP BY borough, fate
