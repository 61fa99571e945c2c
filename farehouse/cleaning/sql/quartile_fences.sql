WITH finite AS (
    SELECT year, month, measure, value
    FROM (SELECT * FROM measured_rows WHERE origin = 'records' AND is_valid)
    UNPIVOT (value FOR measure IN (trip_distance, trip_duration, average_speed))
    WHERE isfinite(value)
), fences AS (
    SELECT year, month, measure, count(*) AS n,
           quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM finite
    GROUP BY year, month, measure
)
SELECT fences.*, count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outliers
FROM fences JOIN finite USING (year, month, measure)
GROUP BY ALL
