SELECT *, (
    dropoff_at > pickup_at AND datediff('minute', pickup_at, dropoff_at) <= 360
    AND trip_distance >= 0.1 AND trip_distance <= 100 AND fare_amount >= 0
    AND total_amount >= 0 AND total_amount <= 1000 AND pulocationid + dolocationid IS NOT NULL
) IS TRUE AS is_accepted
FROM all_services
