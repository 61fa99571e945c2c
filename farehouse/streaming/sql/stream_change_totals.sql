WITH signed AS (
    SELECT *, if(change_type IN ('insert', 'update_postimage'), 1, -1) AS sign,
           if(abs(fare_amount) <= 1e12,
              (round(fare_amount::VARCHAR::DECIMAL(36, 20), 2) * 100)::BIGINT, 0) AS cents
    FROM trip_changes
    WHERE change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage')
)
SELECT year, month, payment_type, sum(sign)::BIGINT AS trips,
       sum(sign * cents)::BIGINT AS fare_cents
FROM signed
GROUP BY year, month, payment_type
HAVING trips > 0
