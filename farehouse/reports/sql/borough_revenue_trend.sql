WITH months AS (
    SELECT borough, year, month, sum(revenue) AS total_revenue
    FROM fact_trips LEFT JOIN dim_zone ON zone_id = pickup_zone_id
    GROUP BY borough, year, month
)
SELECT m.*, m.total_revenue / nullif(earlier.total_revenue, 0) AS growth_factor,
       sum(m.total_revenue) OVER (PARTITION BY m.borough, m.year ORDER BY m.month) AS year_to_date
FROM months m
LEFT JOIN months earlier ON earlier.borough IS NOT DISTINCT FROM m.borough
                        AND earlier.year * 12 + earlier.month = m.year * 12 + m.month - 1
