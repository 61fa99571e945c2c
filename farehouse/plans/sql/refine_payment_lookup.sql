SELECT payment_type_id, payment_type, edition
FROM payment_rows
QUALIFY payment_type_id IS NULL OR edition = min(edition) OVER (PARTITION BY payment_type_id)
