WITH pieces AS (
    SELECT pickup_at, dropoff_at, unnest(range(date_trunc('hour', pickup_at), dropoff_at, INTERVAL 1 HOUR)) AS hour_start
    FROM accepted
),
levels AS (
    SELECT hour_start, moment, count(*) AS under_way
    FROM (SELECT DISTINCT hour_start, greatest(pickup_at, hour_start) AS moment FROM pieces)
    JOIN pieces USING (hour_start) WHERE pickup_at <= moment AND moment < dropoff_at GROUP BY ALL
),
peaks AS (SELECT DISTINCT ON (hour_start) * FROM levels ORDER BY hour_start, under_way DESC, moment)
SELECT
    hour_start, count(*) AS active_trips, under_way AS peak_trips, moment AS peak_at,
    sum(epoch_us(least(dropoff_at, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_at, hour_start))) / 1e6
        AS occupied_seconds
FROM pieces JOIN peaks USING (hour_start) GROUP BY ALL
