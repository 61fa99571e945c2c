WITH unmatched AS (
    SELECT DISTINCT origin, year, month, deterministic_hash_key, lpep_pickup_datetime,
           lpep_dropoff_datetime, pulocationid, dolocationid,
           if(isfinite(total_amount), total_amount, 0) AS revenue
    FROM keyed_rows
    WHERE origin IN ('records', 'reissues') AND is_valid
    QUALIFY count(DISTINCT origin) OVER (PARTITION BY year, month, deterministic_hash_key) = 1
)
SELECT year, month, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       count(*) FILTER (origin = 'records') AS withdrawn_records,
       count(*) FILTER (origin = 'reissues') AS corrected_records,
       sum(revenue) FILTER (origin = 'records') AS withdrawn_revenue,
       sum(revenue) FILTER (origin = 'reissues') AS corrected_revenue
FROM unmatched
GROUP BY ALL
HAVING withdrawn_records > 0 AND corrected_records > 0
