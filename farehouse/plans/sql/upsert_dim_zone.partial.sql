SELECT zone_id, borough, service_zone, zone1, zone2
FROM zone_rows
WHERE zone_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY edition DESC, line_no) = 1
