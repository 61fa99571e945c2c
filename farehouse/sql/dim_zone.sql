-- Each zone as it was first listed.
SELECT * FROM zone_rows
WHERE zone_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY edition, line_no) = 1
