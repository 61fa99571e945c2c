WITH ends AS (
    SELECT trip_id, 'pickup' AS zone_role, pickup_zone_id AS zone_id FROM fact_trips
    UNION ALL SELECT trip_id, 'dropoff', dropoff_zone_id FROM fact_trips
)
SELECT trip_id, zone_role, zone_id, edition IS NOT NULL AS repaired, borough
FROM ends LEFT JOIN dim_zone USING (zone_id)
WHERE edition IS NULL OR edition > (SELECT min(edition) FROM zone_lookup)
