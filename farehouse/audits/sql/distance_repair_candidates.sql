WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips, quantile_disc(trip_distance, 0.5) AS suggested_distance
    FROM accepted GROUP BY ALL HAVING route_trips >= 5
)
SELECT
    file_year, file_month, vendorid, pickup_at, dropoff_at, pulocationid, dolocationid, trip_distance, fare_amount,
    total_amount, route_trips, suggested_distance
FROM yellow LEFT JOIN routes USING (pulocationid, dolocationid) WHERE labels = ['invalid_distance']
