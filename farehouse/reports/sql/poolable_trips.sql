WITH parties AS (
    SELECT pulocationid, trip_distance, count(*) OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY pickup_at
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
    ) - 1 AS partners
    FROM accepted WHERE passenger_count IN (1, 2)
)
SELECT
    pulocationid, count(*) AS candidates, count(*) FILTER (partners > 0) AS poolable_trips,
    (sum(partners) // 2)::BIGINT AS pairs, sum(if(partners > 0, trip_distance, 0)) AS poolable_miles
FROM parties GROUP BY pulocationid
