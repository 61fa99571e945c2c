-- Each payment code as it was first listed.
SELECT * FROM payment_rows
WHERE payment_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_type_id ORDER BY edition, line_no) = 1
