WITH waits AS (
    SELECT
        done.dolocationid AS locationid, hour(done.dropoff_at) AS dropoff_hour,
        (epoch_us(hailed.pickup_at) - epoch_us(done.dropoff_at)) / 1e6 AS wait
    FROM accepted done
    ASOF LEFT JOIN accepted hailed ON hailed.pulocationid = done.dolocationid AND done.dropoff_at < hailed.pickup_at
)
SELECT
    locationid, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS followed,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits GROUP BY ALL
