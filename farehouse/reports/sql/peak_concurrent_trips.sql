WITH events AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM fact_trips
    UNION ALL SELECT dropoff_datetime, -1 FROM fact_trips
), swept AS (
    SELECT *, sum(change) OVER (ORDER BY moment)::BIGINT AS under_way FROM events
)
SELECT moment::DATE AS pickup_date, under_way AS peak_trips, moment AS peak_time
FROM swept
WHERE change = 1
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY under_way DESC, moment) = 1
