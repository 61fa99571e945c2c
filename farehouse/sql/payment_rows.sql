-- Every line of every edition of the payment lookup, typed and trimmed.
SELECT TRY_CAST(regexp_extract(payment_type_code, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER)
           AS payment_type_id,
       trim(payment_type, ' ') AS payment_type,
       edition, line_no
FROM payment_lookup
