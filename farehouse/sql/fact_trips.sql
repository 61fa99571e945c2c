-- Each refined trip once, under its earliest month.
SELECT *, deterministic_hash_key AS trip_id,
       if(isfinite(fare_amount), fare_amount, 0) AS fare,
       if(isfinite(total_amount), total_amount, 0) AS revenue
FROM silver_trips
QUALIFY row_number() OVER (PARTITION BY deterministic_hash_key ORDER BY year, month) = 1
