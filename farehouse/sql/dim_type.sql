-- Each trip type as it was first listed.
SELECT * FROM trip_type_rows
WHERE trip_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_type_id ORDER BY edition, line_no) = 1
