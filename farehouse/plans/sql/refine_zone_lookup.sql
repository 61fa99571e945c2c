SELECT zone_id, borough, zone1, zone2, service_zone, edition
FROM zone_rows
QUALIFY zone_id IS NULL OR edition = min(edition) OVER (PARTITION BY zone_id)
