SELECT year, month, deterministic_hash_key,
       count(*) FILTER (origin = 'records') AS old_copies,
       count(*) FILTER (origin = 'reissues') AS new_copies,
       CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'withdrawn'
            ELSE 'recounted' END AS status
FROM keyed_rows SEMI JOIN trip_reissues USING (year, month)
GROUP BY year, month, deterministic_hash_key
HAVING old_copies <> new_copies
