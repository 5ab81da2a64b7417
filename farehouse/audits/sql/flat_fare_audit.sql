WITH flat AS (
    SELECT *, count(*) OVER (PARTITION BY file_start, fare_amount) AS at_this_fare FROM accepted WHERE ratecodeid = 2
)
SELECT
    file_year, file_month, count(*) AS trips, first(fare_amount ORDER BY at_this_fare DESC, fare_amount) AS usual_fare,
    trips - max(at_this_fare) AS other_fare_trips,
    count(*) FILTER (NOT list_has_any([pulocationid, dolocationid], [132, 138])) AS no_airport_trips
FROM flat GROUP BY file_year, file_month
