SELECT payment_type, count(*) AS trips, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS place
FROM fact_trips LEFT JOIN dim_payment ON payment_type_id = payment_id
GROUP BY payment_type
