SELECT year, month, vendorid, rule, count(*) AS row_count
FROM (SELECT *, unnest(if(reasons = '', ['valid'], string_split(reasons, ','))) AS rule
      FROM judged_rows)
GROUP BY ALL
