WITH usable AS (
    SELECT year, month, trip_distance FROM trip_records
    WHERE isfinite(trip_distance) AND trip_distance > 0
), pairs AS (
    SELECT *, true AS own FROM usable
    UNION ALL
    SELECT year + (month = 12)::INTEGER, if(month = 12, 1, month + 1), trip_distance, false
    FROM usable
), shares AS (
    SELECT year, month,
           count(*) FILTER (own) OVER pair AS n, count(*) FILTER (NOT own) OVER pair AS previous_n,
           count(*) FILTER (own) OVER (pair ORDER BY trip_distance) / n AS share,
           count(*) FILTER (NOT own) OVER (pair ORDER BY trip_distance) / previous_n
               AS previous_share
    FROM pairs
    WINDOW pair AS (PARTITION BY year, month)
)
SELECT year, month, n, previous_n, max(abs(share - previous_share)) AS drift
FROM shares
WHERE n > 0 AND previous_n > 0
GROUP BY ALL
