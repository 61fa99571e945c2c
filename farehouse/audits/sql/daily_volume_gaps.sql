WITH months AS (
    SELECT DISTINCT make_date(year, month, 1) AS first_day
    FROM trip_records
    WHERE month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999
), calendar AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM months
), days AS (
    SELECT pickup_date, count(lpep_pickup_datetime) AS trips
    FROM calendar LEFT JOIN trip_records ON lpep_pickup_datetime::DATE = pickup_date
    GROUP BY pickup_date
)
SELECT d.pickup_date, d.trips, avg(earlier.trips) AS usual_trips,
       coalesce(d.trips = 0 OR d.trips < usual_trips / 2, false) AS is_low
FROM days d LEFT JOIN days earlier ON d.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
GROUP BY d.pickup_date, d.trips
