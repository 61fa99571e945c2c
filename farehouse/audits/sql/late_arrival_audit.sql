SELECT year, month,
       (year * 12 + month - year(lpep_pickup_datetime) * 12 - month(lpep_pickup_datetime))::INTEGER
           AS lag_months,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM trip_records
GROUP BY year, month, lag_months
