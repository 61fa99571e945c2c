SELECT deterministic_hash_key AS trip_id, pickup.zone_id AS pickup_zone_id,
       dropoff.zone_id AS dropoff_zone_id, paid.payment_type_id, kind.trip_type_id,
       trip_distance, trip_duration, total_amount, year, month, commit_version
FROM measured_rows t
LEFT JOIN dim_zone pickup ON pickup.zone_id = t.pickup_zone_id
LEFT JOIN dim_zone dropoff ON dropoff.zone_id = t.dropoff_zone_id
LEFT JOIN dim_payment paid ON paid.payment_type_id = t.payment_id
LEFT JOIN dim_type kind ON kind.trip_type_id = t.trip_type_id
WHERE origin = 'changes' AND change_type IN ('insert', 'update_postimage') AND is_valid
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY commit_version DESC, year, month) = 1
