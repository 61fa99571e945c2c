WITH finite AS (
    SELECT year, month, measure, value
    FROM (SELECT * FROM measured_rows WHERE origin = 'records' AND is_valid)
    UNPIVOT (value FOR measure IN (trip_distance, trip_duration, average_speed))
    WHERE isfinite(value)
)
SELECT measure, count(*) AS n FROM finite GROUP BY measure
