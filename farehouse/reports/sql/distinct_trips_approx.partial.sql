SELECT year, month, count(*) AS row_count FROM trip_records GROUP BY year, month
