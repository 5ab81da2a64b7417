SELECT
    file_year, file_month, hvfhs_license_num, count(*) AS rides,
    count(*) FILTER (request_datetime > pickup_datetime) AS requested_after_pickup,
    count(*) FILTER (on_scene_datetime > pickup_datetime) AS arrived_after_pickup,
    count(*) - count(on_scene_datetime) AS arrival_missing,
    count(*) FILTER (abs(epoch(dropoff_datetime - pickup_datetime) - trip_time) > 60) AS duration_misreported
FROM fhvhv_trips GROUP BY ALL
