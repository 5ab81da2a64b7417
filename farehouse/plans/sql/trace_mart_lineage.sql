WITH contributions AS (
    SELECT 'gold.mart_hourly_demand' AS mart, pickup_date, pickup_hour, file_year, file_month, total FROM accepted
    UNION ALL BY NAME
    SELECT 'gold.mart_zone_revenue' AS mart, pickup_borough, pickup_zone, file_year, file_month, total FROM accepted
    UNION ALL BY NAME
    SELECT 'gold.mart_airport_trips' AS mart, pickup_date, file_year, file_month, total FROM accepted WHERE at_airport
)
SELECT
    mart, pickup_date, pickup_hour, pickup_borough, pickup_zone, file_year, file_month,
    count(*) AS trips, round(sum(total), 2)::DOUBLE AS revenue
FROM contributions GROUP BY ALL
