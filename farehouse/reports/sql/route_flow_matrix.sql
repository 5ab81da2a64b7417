WITH routes AS (
    SELECT
        pulocationid, dolocationid, pickup_zone, dropoff_zone, count(*) AS trips,
        round(sum(total), 2)::DOUBLE AS gross_revenue, avg(trip_distance) AS avg_trip_distance
    FROM accepted GROUP BY ALL
)
SELECT
    there.*, there.trips / sum(there.trips) OVER (PARTITION BY there.pulocationid) AS share_of_origin,
    ifnull(back.trips, 0) AS return_trips
FROM routes there
LEFT JOIN routes back ON back.pulocationid = there.dolocationid AND back.dolocationid = there.pulocationid
