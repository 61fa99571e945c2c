WITH numbers AS (
    SELECT year, month,
           COLUMNS(* EXCLUDE (year, month, lpep_pickup_datetime, lpep_dropoff_datetime,
                              store_and_fwd_flag))::VARCHAR
    FROM trip_records
), cells AS (
    SELECT *, text::DOUBLE AS value
    FROM numbers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
)
SELECT year, month, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS nulls,
       count(*) FILTER (NOT isfinite(value)) AS non_finite,
       count(*) FILTER (value = 0) AS zeros,
       count(*) FILTER (value < 0 AND isfinite(value)) AS negatives,
       count(DISTINCT if(value = 0, '0', text)) FILTER (isfinite(value)) AS distinct_values,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM cells
GROUP BY year, month, column_name
