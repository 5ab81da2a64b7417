WITH starts AS (
    SELECT DISTINCT pulocationid, pickup_at AS first_pickup_at FROM accepted own
    WHERE NOT EXISTS (
        FROM accepted other WHERE other.pulocationid = own.pulocationid
            AND other.pickup_at < own.pickup_at AND other.pickup_at >= own.pickup_at - INTERVAL 15 MINUTE
    )
)
SELECT
    trip.pulocationid, first_pickup_at, max(pickup_at) AS last_pickup_at,
    count(*) AS trips, round(sum(total), 2)::DOUBLE AS gross_revenue
FROM accepted trip ASOF JOIN starts ON starts.pulocationid = trip.pulocationid AND pickup_at >= first_pickup_at
GROUP BY ALL
