SELECT *,
       if(layer = 'bronze' AND table_name = 'trip', (SELECT count(*) FROM trip_records), 0)
           AS row_count
FROM (VALUES
    ('bronze', 'payment', 4, NULL), ('bronze', 'zone', 6, NULL), ('bronze', 'type', 4, NULL),
    ('bronze', 'trip', 24, 'year,month'),
    ('silver', 'payment', 4, NULL), ('silver', 'zone', 7, NULL), ('silver', 'type', 4, NULL),
    ('silver', 'trip', 18, 'year,month'),
    ('gold', 'dim_payment', 3, NULL), ('gold', 'dim_zone', 6, NULL), ('gold', 'dim_type', 3, NULL),
    ('gold', 'fact_trips', 17, 'year,month')
) declared(layer, table_name, column_count, partitioned_by)
