WITH routes AS (
    SELECT *, quantile_disc(seconds, 0.25) OVER route::DOUBLE AS q1,
              quantile_disc(seconds, 0.75) OVER route::DOUBLE AS q3
    FROM measured_rows
    WHERE origin = 'records' AND is_valid
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT pulocationid, dolocationid, lpep_pickup_datetime, seconds,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM routes
WHERE seconds NOT BETWEEN lower_fence AND upper_fence
