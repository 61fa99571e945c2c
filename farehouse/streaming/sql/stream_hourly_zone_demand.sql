SELECT pulocationid, date_trunc('hour', lpep_pickup_datetime) AS hour_start, count(*) AS pickups,
       count(*) FILTER ([year, month] > [year(lpep_pickup_datetime), month(lpep_pickup_datetime)])
           AS late_pickups
FROM trip_records
WHERE pulocationid IS NOT NULL AND lpep_pickup_datetime IS NOT NULL
GROUP BY ALL
