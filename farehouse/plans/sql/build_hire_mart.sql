SELECT
    pickup_datetime::DATE AS pickup_date, hvfhs_license_num, count(*) AS trips,
    count(*) FILTER (upper(trim(shared_match_flag, ' ')) = 'Y') AS shared_trips,
    count(DISTINCT nullif(upper(trim(dispatching_base_num, ' ')), '')) AS bases,
    round(sum(base_passenger_fare::DECIMAL(18, 6)), 2)::DOUBLE AS base_fares,
    round(sum(ride.driver_pay::DECIMAL(18, 6)), 2)::DOUBLE AS driver_pay,
    round(sum(ride.tips::DECIMAL(18, 6)), 2)::DOUBLE AS tips,
    sum(ride.driver_pay) / nullif(sum(base_passenger_fare), 0) AS pay_share
FROM fhvhv_trips ride
WHERE dropoff_datetime > pickup_datetime AND datediff('minute', pickup_datetime, dropoff_datetime) <= 360
    AND trip_miles BETWEEN 0.1 AND 100 AND base_passenger_fare BETWEEN 0 AND 1000
    AND pulocationid + dolocationid IS NOT NULL
GROUP BY ALL
