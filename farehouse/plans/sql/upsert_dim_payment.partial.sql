SELECT payment_type_id, payment_type
FROM payment_rows
WHERE payment_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_type_id ORDER BY edition DESC, line_no) = 1
