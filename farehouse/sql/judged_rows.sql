-- Every published row with the rules that it breaks, joined by commas.
SELECT *, concat_ws(',',
    if(lpep_pickup_datetime IS NULL, 'no_pickup_time', NULL),
    if(lpep_dropoff_datetime IS NULL, 'no_dropoff_time', NULL),
    if(pulocationid IS NULL, 'no_pickup_zone', NULL),
    if(dolocationid IS NULL, 'no_dropoff_zone', NULL),
    if(TRY_CAST(payment_type AS INTEGER) IS NULL, 'no_payment', NULL),
    if(TRY_CAST(trip_type AS INTEGER) IS NULL, 'no_trip_type', NULL),
    if(coalesce(TRY_CAST(passenger_count AS INTEGER), 0) <= 0, 'bad_passengers', NULL),
    if(coalesce(trip_distance, 0) <= 0, 'bad_distance', NULL),
    if(coalesce(fare_amount, 0) <= 0, 'bad_fare', NULL),
    if(coalesce(total_amount, 0) <= 0, 'bad_total', NULL),
    if(lpep_dropoff_datetime <= lpep_pickup_datetime, 'bad_order', NULL)
) AS reasons
FROM trip_records
