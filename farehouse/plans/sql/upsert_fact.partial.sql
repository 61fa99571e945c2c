WITH once AS (
    SELECT origin, deterministic_hash_key AS trip_id, year, month, pickup_datetime, trip_distance,
           fare_amount, total_amount
    FROM measured_rows
    WHERE origin IN ('records', 'reissues') AND is_valid
    QUALIFY row_number() OVER (PARTITION BY origin, trip_id ORDER BY year, month) = 1
), merged AS (
    SELECT * FROM once
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY origin = 'reissues' DESC) = 1
)
SELECT merged.* EXCLUDE (origin),
       CASE WHEN earlier.trip_id IS NULL THEN 'inserted'
            WHEN merged.origin = 'reissues' THEN 'updated'
            ELSE 'kept' END AS outcome,
       earlier.year AS earlier_year, earlier.month AS earlier_month
FROM merged
LEFT JOIN once earlier ON earlier.origin = 'records' AND earlier.trip_id = merged.trip_id
