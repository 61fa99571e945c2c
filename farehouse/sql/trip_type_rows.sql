-- Every line of every edition of the trip-type lookup, typed and trimmed.
SELECT TRY_CAST(regexp_extract(trip_type, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER)
           AS trip_type_id,
       trim(description, ' ') AS trip_type,
       edition, line_no
FROM trip_type_lookup
