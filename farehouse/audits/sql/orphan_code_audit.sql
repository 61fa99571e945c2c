WITH orphans AS (
    SELECT 'pulocationid' AS column_name, pulocationid::BIGINT AS code, year, month
    FROM trip_records ANTI JOIN zone_rows ON zone_id = pulocationid
    UNION ALL
    SELECT 'dolocationid', dolocationid, year, month
    FROM trip_records ANTI JOIN zone_rows ON zone_id = dolocationid
    UNION ALL
    SELECT 'payment_type', t.payment_type, year, month
    FROM trip_records t ANTI JOIN payment_rows ON payment_type_id = t.payment_type
    UNION ALL
    SELECT 'trip_type', t.trip_type, year, month
    FROM trip_records t ANTI JOIN trip_type_rows ON trip_type_id = t.trip_type
)
SELECT column_name, code, count(*) AS row_count,
       min(year * 100 + month) AS first_period, max(year * 100 + month) AS last_period
FROM orphans
WHERE code IS NOT NULL
GROUP BY column_name, code
