WITH days AS (
    SELECT pickup_zone_id, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           sum(revenue) AS total_revenue
    FROM fact_trips
    GROUP BY ALL
)
SELECT *, sum(trips) OVER seven_days::BIGINT AS trips_7d,
       sum(total_revenue) OVER seven_days AS revenue_7d
FROM days
WINDOW seven_days AS (PARTITION BY pickup_zone_id ORDER BY pickup_date
                      RANGE INTERVAL 6 DAYS PRECEDING)
