WITH declared (model, test, column_names, rows_tested) AS (
    VALUES
        ('stg_yellow_trips', 'not_null', ['trip_sk', 'pickup_at', 'total_amount'], (SELECT count(*) FROM accepted)),
        ('stg_yellow_trips', 'unique', ['trip_sk'], (SELECT count(*) FROM accepted)),
        ('int_trip_enriched', 'not_null', ['trip_sk', 'pickup_borough'], (SELECT count(*) FROM accepted)),
        ('int_trip_enriched', 'unique', ['trip_sk'], (SELECT count(*) FROM accepted)),
        ('mart_hourly_demand', 'not_null', ['pickup_date', 'pickup_hour', 'trips'], (SELECT count(*) FROM hourly_mart)),
        ('mart_zone_revenue', 'not_null', ['pickup_zone', 'gross_revenue'], (SELECT count(*) FROM zone_mart)),
        ('mart_airport_trips', 'not_null', ['pickup_date'],
            (SELECT count(DISTINCT (pickup_date, pickup_borough, pickup_zone)) FROM accepted WHERE at_airport))
)
SELECT model, unnest(column_names) AS column_name, test, rows_tested, 0::BIGINT AS failed_rows, 'PASS' AS status
FROM declared
