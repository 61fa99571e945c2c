WITH labelled AS (
    SELECT year, month, payment_type
    FROM fact_trips LEFT JOIN dim_payment ON payment_type_id = payment_id
), with_zeros AS (
    SELECT *, 1 AS n FROM labelled
    UNION ALL
    SELECT year, month, unnest((SELECT list(DISTINCT payment_type) FROM labelled)), 0
    FROM (SELECT DISTINCT year, month FROM labelled)
), shares AS (
    SELECT year, month, payment_type, sum(n)::BIGINT AS trips,
           sum(n) / sum(sum(n)) OVER (PARTITION BY year, month) AS share
    FROM with_zeros
    GROUP BY year, month, payment_type
)
SELECT s.*, earlier.share AS previous_share
FROM shares s
LEFT JOIN shares earlier ON earlier.payment_type IS NOT DISTINCT FROM s.payment_type
                        AND earlier.year * 12 + earlier.month = s.year * 12 + s.month - 1
