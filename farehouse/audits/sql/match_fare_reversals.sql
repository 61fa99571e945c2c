SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount < 0) AS reversals,
       count(*) FILTER (total_amount > 0) AS charges,
       least(reversals, charges) AS matched
FROM trip_records
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND isfinite(total_amount)
GROUP BY lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, amount
HAVING reversals > 0
