SELECT pulocationid, year, month, count(*) AS n
FROM trip_records
WHERE pulocationid IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
GROUP BY ALL
