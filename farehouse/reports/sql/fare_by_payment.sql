SELECT payment_type, sum(fare) AS fare_revenue,
       rank() OVER (ORDER BY round(sum(fare) * 100) DESC)::INTEGER AS place
FROM fact_trips LEFT JOIN dim_payment ON payment_type_id = payment_id
GROUP BY payment_type
