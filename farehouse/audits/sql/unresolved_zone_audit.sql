WITH ends AS (
    SELECT service, 'pickup' AS trip_end, pulocationid AS id, pickup_at FROM all_services
    UNION ALL SELECT service, 'dropoff', dolocationid, pickup_at FROM all_services
)
SELECT
    service, trip_end, id AS locationid,
    CASE WHEN z.locationid IS NULL THEN 'not_in_lookup' WHEN zone IS NULL THEN 'no_name' ELSE 'named_unknown' END
        AS problem,
    count(*) AS trips, min(pickup_at) AS first_seen_at, max(pickup_at) AS last_seen_at
FROM ends LEFT JOIN taxi_zones z ON z.locationid = id
WHERE id IS NOT NULL AND ifnull(zone, 'Unknown') = 'Unknown' GROUP BY ALL
