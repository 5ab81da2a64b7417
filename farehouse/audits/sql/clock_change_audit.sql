WITH spanning AS (
    SELECT *, 'forward' AS change FROM yellow WHERE pickup_at < '2024-03-10 02:00' AND dropoff_at >= '2024-03-10 03:00'
    UNION ALL
    SELECT *, 'back' FROM yellow
    WHERE (pickup_at < '2023-11-05 01:00' AND dropoff_at >= '2023-11-05 02:00')
        OR (seconds < 0 AND date_trunc('hour', pickup_at) = '2023-11-05 01:00'
            AND date_trunc('hour', dropoff_at) = '2023-11-05 01:00')
)
SELECT
    pickup_at, dropoff_at, pulocationid, dolocationid, change, floor(seconds)::BIGINT AS wall_seconds,
    wall_seconds + if(change = 'back', 3600, -3600) AS true_seconds
FROM spanning
