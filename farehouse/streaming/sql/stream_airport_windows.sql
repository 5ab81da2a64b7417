SELECT
    pulocationid AS airport_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips,
    sum(party)::BIGINT AS passengers, round(sum(total), 2)::DOUBLE AS gross_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM accepted WHERE pulocationid IN (132, 138)
)
GROUP BY ALL
