SELECT deterministic_hash_key, count(*) AS copies, count(DISTINCT (year, month)) AS file_count,
       count(DISTINCT vendorid) AS vendor_count,
       min(year * 100 + month) AS first_period, max(year * 100 + month) AS last_period
FROM keyed_rows
WHERE origin = 'records'
GROUP BY deterministic_hash_key
HAVING copies > 1
