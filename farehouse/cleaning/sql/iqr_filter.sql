WITH finite AS (
    SELECT *, quantile_disc(fare_amount, 0.25) OVER () AS q1,
              quantile_disc(fare_amount, 0.75) OVER () AS q3
    FROM trip_records
    WHERE isfinite(fare_amount)
)
SELECT * EXCLUDE (q1, q3) FROM finite
WHERE fare_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
