-- The keyed rows with their measures. Rounding goes through the shortest decimal text of a double.
WITH timed AS (
    SELECT *,
           date_diff('second', date_trunc('second', pickup_datetime),
                     date_trunc('second', dropoff_datetime)) AS seconds
    FROM keyed_rows
), rounded AS (
    SELECT *,
           list_transform(
               [trip_distance * 1.60934::DOUBLE, seconds / 60, total_amount - fare_amount],
               lambda x: if(abs(x) < 1e15, round(x::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE, x)
           ) AS m,
           m[1] / nullif(m[2] / 60, 0) AS speed
    FROM timed
)
SELECT * EXCLUDE (m, speed) REPLACE (m[1] AS trip_distance),
       trip_distance AS miles,
       m[2] AS trip_duration,
       if(abs(speed) < 1e15, round(speed::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE, speed)
           AS average_speed,
       m[3] AS extra_charge
FROM rounded
