SELECT 'zone' AS dimension, zone_id AS id, zone1 AS label, zone2, borough, service_zone
FROM dim_zone
UNION ALL SELECT 'payment', payment_type_id, payment_type, NULL, NULL, NULL FROM dim_payment
UNION ALL SELECT 'type', trip_type_id, trip_type, NULL, NULL, NULL FROM dim_type
