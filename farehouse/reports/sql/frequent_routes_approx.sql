SELECT pulocationid, dolocationid, count(*) AS trips, sum(count(*)) OVER ()::BIGINT AS all_trips
FROM trip_records
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY trips >= 0.002 * all_trips
