WITH batches AS (SELECT *, 1 AS batch FROM measured_rows WHERE origin = 'reissues' AND is_valid),
$outlier_chain, restated AS (
    SELECT * FROM silver_trips ANTI JOIN trip_reissues USING (year, month)
    UNION ALL BY NAME SELECT * FROM survivors
), final AS (
    SELECT *, deterministic_hash_key AS trip_id, count(*) OVER (PARTITION BY trip_id) AS copies
    FROM restated
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY year, month) = 1
)
SELECT trip_id,
       CASE WHEN earlier.year IS NULL THEN 'added'
            WHEN t.year IS NULL THEN 'removed'
            WHEN (t.year, t.month) != (earlier.year, earlier.month) THEN 'moved'
            ELSE 'kept' END AS outcome,
       t.year, t.month, earlier.year AS earlier_year, earlier.month AS earlier_month,
       coalesce(copies, 0) AS silver_copies,
       pickup.zone_id AS pickup_zone_id, dropoff.zone_id AS dropoff_zone_id,
       paid.payment_type_id, kind.trip_type_id,
       t.pickup_datetime, t.trip_distance, t.fare_amount, t.total_amount
FROM final t
FULL JOIN fact_trips earlier USING (trip_id)
LEFT JOIN dim_zone pickup ON pickup.zone_id = t.pickup_zone_id
LEFT JOIN dim_zone dropoff ON dropoff.zone_id = t.dropoff_zone_id
LEFT JOIN dim_payment paid ON paid.payment_type_id = t.payment_id
LEFT JOIN dim_type kind ON kind.trip_type_id = t.trip_type_id
