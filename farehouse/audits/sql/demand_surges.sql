WITH hourly AS (SELECT pulocationid, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips FROM accepted GROUP BY ALL),
history AS (
    SELECT pulocationid, later AS hour_start, sum(trips) / 4 AS mean
    FROM (SELECT *, hour_start + to_days(unnest([7, 14, 21, 28])) AS later FROM hourly) GROUP BY ALL
)
SELECT
    pulocationid, hour_start, trips, ifnull(mean, 0) AS expected_trips,
    (trips - expected_trips) / sqrt(expected_trips + 1) AS score
FROM hourly LEFT JOIN history USING (pulocationid, hour_start)
WHERE score > 4 AND hour_start >= (SELECT min(file_start) + 28 FROM yellow)
