SELECT year, month, borough, count(*) AS trips,
       sum(if(isfinite(total_amount), total_amount, 0)) AS total_revenue
FROM keyed_rows LEFT JOIN dim_zone ON zone_id = pickup_zone_id
WHERE origin = 'records' AND is_valid
GROUP BY year, month, borough
