-- Each time is read with the offsets of the day before and the day after. A reading is real if
-- the city's clocks showed that time at that instant.
WITH trips AS (
    SELECT lpep_pickup_datetime, lpep_dropoff_datetime FROM trip_records
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
), times AS (
    SELECT lpep_pickup_datetime AS wall FROM trips UNION SELECT lpep_dropoff_datetime FROM trips
), readings AS (
    SELECT wall,
           list_transform([-24, 24], lambda h:
               timezone('UTC', timezone('America/Toronto', wall + to_hours(h))) - to_hours(h)
           ) AS tried,
           list_filter(tried, lambda t: timezone('America/Toronto', timezone('UTC', t)) = wall)
               AS shown,
           coalesce(list_min(shown), tried[1]) AS earlier,
           coalesce(list_max(shown), tried[1]) AS later
    FROM times
)
SELECT trips.*, pickup.earlier AS pickup_utc,
       if(dropoff.earlier < pickup.earlier, dropoff.later, dropoff.earlier) AS dropoff_utc,
       date_diff('second', date_trunc('second', pickup_utc), date_trunc('second', dropoff_utc))
           AS elapsed_seconds
FROM trips
JOIN readings pickup ON pickup.wall = lpep_pickup_datetime
JOIN readings dropoff ON dropoff.wall = lpep_dropoff_datetime
