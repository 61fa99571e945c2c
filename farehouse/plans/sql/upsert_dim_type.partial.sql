SELECT trip_type_id, trip_type
FROM trip_type_rows
WHERE trip_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_type_id ORDER BY edition DESC, line_no) = 1
