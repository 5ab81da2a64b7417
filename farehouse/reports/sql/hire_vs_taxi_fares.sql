WITH rides AS (
    SELECT hvfhs_license_num, hour(pickup_datetime) AS pickup_hour, base_passenger_fare AS fare, (
        SELECT first(fare_amount ORDER BY pickup_at DESC, fare_amount) FROM accepted cab
        WHERE cab.pulocationid = ride.pulocationid AND cab.dolocationid = ride.dolocationid
            AND pickup_at BETWEEN pickup_datetime - INTERVAL 24 HOUR AND pickup_datetime
    ) AS cab_fare
    FROM fhvhv_trips ride
    WHERE pickup_datetime IS NOT NULL AND pulocationid + dolocationid IS NOT NULL AND base_passenger_fare > 0
)
SELECT
    hvfhs_license_num, pickup_hour, count(*) AS rides, count(cab_fare) AS matched,
    count(*) FILTER (fare < cab_fare) AS cheaper,
    sum(fare) FILTER (cab_fare IS NOT NULL) / nullif(sum(cab_fare), 0) AS fare_ratio
FROM rides GROUP BY ALL
