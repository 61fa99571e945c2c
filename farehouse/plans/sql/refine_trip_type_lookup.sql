SELECT trip_type_id, trip_type, edition
FROM trip_type_rows
QUALIFY trip_type_id IS NULL OR edition = min(edition) OVER (PARTITION BY trip_type_id)
