WITH ends AS (
    SELECT revenue, 'pickup' AS zone_role, pickup_zone_id AS zone_id FROM fact_trips
    UNION ALL SELECT revenue, 'dropoff', dropoff_zone_id FROM fact_trips
)
SELECT zone_role, borough, sum(revenue) AS total_revenue,
       rank() OVER (PARTITION BY zone_role ORDER BY round(sum(revenue) * 100) DESC)::INTEGER
           AS place
FROM ends LEFT JOIN dim_zone USING (zone_id)
GROUP BY zone_role, borough
