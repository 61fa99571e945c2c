WITH compared AS (
    SELECT zone_id, attribute,
           first(value ORDER BY edition, line_no) AS stored_value,
           first(value ORDER BY edition DESC, line_no) AS latest_value
    FROM zone_rows UNPIVOT INCLUDE NULLS (value FOR attribute IN (borough, zone, service_zone))
    WHERE zone_id IS NOT NULL
    GROUP BY zone_id, attribute
)
SELECT *,
       (SELECT count(*) FROM trip_records WHERE zone_id IN (pulocationid, dolocationid))
           AS affected_rows
FROM compared
WHERE stored_value IS DISTINCT FROM latest_value
