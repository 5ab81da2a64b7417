WITH ends AS (
    SELECT pulocationid AS locationid, date_trunc('hour', pickup_at) AS hour_start, -1 AS cabs FROM accepted
    UNION ALL SELECT dolocationid, date_trunc('hour', dropoff_at), 1 FROM accepted
)
SELECT
    locationid, hour_start, count(*) FILTER (cabs < 0) AS pickups, count(*) FILTER (cabs > 0) AS dropoffs,
    sum(cabs)::BIGINT AS net_flow,
    sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM ends GROUP BY locationid, hour_start
