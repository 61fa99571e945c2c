WITH batches AS (SELECT *, 1 AS batch FROM measured_rows WHERE origin = 'records' AND is_valid),
$outlier_chain, steps AS (
    SELECT 1 AS step, 'trip_distance' AS measure, count(*) AS rows_in, max(q1) AS q1, max(q3) AS q3,
           (SELECT count(*) FROM after_distance) AS rows_out
    FROM distance_step
    UNION ALL
    SELECT 2, 'trip_duration', count(*), max(q1), max(q3), (SELECT count(*) FROM after_duration)
    FROM duration_step
    UNION ALL
    SELECT 3, 'average_speed', count(*), max(q1), max(q3), (SELECT count(*) FROM survivors)
    FROM speed_step
)
SELECT step, measure, rows_in, q1, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, rows_out
FROM steps
