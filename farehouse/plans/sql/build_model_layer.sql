WITH everything AS (SELECT count(*) AS trips, round(sum(total), 2)::DOUBLE AS revenue FROM accepted)
SELECT 'stg_yellow_trips' AS model, 'view' AS kind, trips AS row_count, * FROM everything
UNION ALL SELECT 'int_trip_enriched', 'table', trips, * FROM everything
UNION ALL SELECT 'mart_hourly_demand', 'table', (SELECT count(*) FROM hourly_mart), * FROM everything
UNION ALL SELECT 'mart_zone_revenue', 'table', (SELECT count(*) FROM zone_mart), * FROM everything
UNION ALL
SELECT
    'mart_airport_trips', 'table', count(DISTINCT (pickup_date, pickup_borough, pickup_zone)), count(*),
    round(sum(total), 2)::DOUBLE
FROM accepted WHERE at_airport
