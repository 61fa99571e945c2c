WITH batches AS (SELECT *, 1 AS batch FROM measured_rows WHERE origin = 'records' AND is_valid),
$outlier_chain, stages AS (
    SELECT year, month, 1 AS stage FROM trip_records
    UNION ALL SELECT year, month, 2 FROM batches
    UNION ALL SELECT year, month, 3 FROM after_distance
    UNION ALL SELECT year, month, 4 FROM after_duration
    UNION ALL SELECT year, month, 5 FROM survivors
    UNION ALL SELECT year, month, 6 FROM fact_trips
)
SELECT year, month,
       count(*) FILTER (stage = 1) AS raw_rows, count(*) FILTER (stage = 2) AS valid_rows,
       count(*) FILTER (stage = 3) AS after_distance, count(*) FILTER (stage = 4) AS after_duration,
       count(*) FILTER (stage = 5) AS silver_rows, count(*) FILTER (stage = 6) AS fact_rows
FROM stages
GROUP BY year, month
