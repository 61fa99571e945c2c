SELECT * FROM trip_records ANTI JOIN trip_reissues USING (year, month)
UNION ALL BY NAME
SELECT * EXCLUDE (access_fee) FROM trip_reissues
