-- From `batches`, measured rows with a `batch` column, to the `survivors` of each batch's fences.
distance_step AS (
    SELECT *, quantile_disc(trip_distance, 0.25) OVER own AS q1,
              quantile_disc(trip_distance, 0.75) OVER own AS q3
    FROM batches WINDOW own AS (PARTITION BY batch)
), after_distance AS (
    SELECT * EXCLUDE (q1, q3) FROM distance_step
    WHERE trip_distance BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), duration_step AS (
    SELECT *, quantile_disc(trip_duration, 0.25) OVER own AS q1,
              quantile_disc(trip_duration, 0.75) OVER own AS q3
    FROM after_distance WINDOW own AS (PARTITION BY batch)
), after_duration AS (
    SELECT * EXCLUDE (q1, q3) FROM duration_step
    WHERE trip_duration BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), speed_step AS (
    SELECT *, quantile_disc(average_speed, 0.25) OVER own AS q1,
              quantile_disc(average_speed, 0.75) OVER own AS q3
    FROM after_duration WINDOW own AS (PARTITION BY batch)
), survivors AS (
    SELECT * EXCLUDE (q1, q3) FROM speed_step
    WHERE average_speed BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
