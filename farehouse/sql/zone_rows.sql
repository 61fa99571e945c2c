-- Every line of every edition of the zone lookup, typed and trimmed.
SELECT TRY_CAST(regexp_extract(locationid, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER)
           AS zone_id,
       trim(borough, ' ') AS borough,
       trim(zone, ' ') AS zone,
       string_split(trim(zone, ' '), '/')[1] AS zone1,
       string_split(trim(zone, ' '), '/')[2] AS zone2,
       trim(service_zone, ' ') AS service_zone,
       edition, line_no
FROM zone_lookup
