SELECT deterministic_hash_key AS trip_id,
       min(CASE WHEN origin = 'reissues' THEN 3
                WHEN [year, month] = (SELECT max([year, month]) FROM trip_records) THEN 2
                ELSE 1 END) AS first_load
FROM keyed_rows
WHERE origin IN ('records', 'reissues')
GROUP BY trip_id
