SELECT
    hvfhs_license_num, ifnull(borough, 'Unknown') AS pickup_borough,
    (upper(trim(wav_request_flag, ' ')) = 'Y') IS TRUE AS wheelchair_request,
    count(*) AS trips, count(*) FILTER (wait < 0) AS early_pickups,
    avg(wait) FILTER (wait >= 0) AS avg_wait_seconds, quantile_disc(wait, 0.9) FILTER (wait >= 0) AS p90_wait_seconds
FROM (SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait FROM fhvhv_trips)
LEFT JOIN taxi_zones ON locationid = pulocationid
WHERE wait IS NOT NULL GROUP BY ALL
