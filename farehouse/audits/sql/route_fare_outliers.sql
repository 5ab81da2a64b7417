WITH quartiles AS (
    SELECT
        pulocationid, dolocationid, count(*) AS route_trips, list(total ORDER BY total) AS totals,
        totals[(route_trips + 3) // 4] AS low, totals[(3 * route_trips + 3) // 4] AS high
    FROM accepted GROUP BY pulocationid, dolocationid
)
SELECT
    pickup_at, pulocationid, dolocationid, trip_distance, total_amount, route_trips, low::DOUBLE AS q1, high::DOUBLE AS q3
FROM accepted JOIN quartiles USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND round(total, 2) > 4 * round(high, 2) - 3 * round(low, 2)
