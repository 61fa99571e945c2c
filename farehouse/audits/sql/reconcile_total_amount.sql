WITH amounts AS (
    SELECT vendorid,
           [total_amount] || list_transform(
               [fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                improvement_surcharge, congestion_surcharge], lambda x: -coalesce(x, 0)) AS signed,
           list_transform(signed, lambda x:
               if(abs(x) <= 1e12, (round(x::VARCHAR::DECIMAL(36, 20), 2) * 100)::BIGINT, NULL)
           ) AS cents
    FROM trip_records
)
SELECT vendorid, if(list_count(cents) = 9, list_sum(cents)::BIGINT, NULL) AS gap_cents,
       count(*) AS row_count
FROM amounts
GROUP BY ALL
