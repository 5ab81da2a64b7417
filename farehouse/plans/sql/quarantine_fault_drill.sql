WITH indexed AS (
    SELECT total, row_number() OVER (ORDER BY pickup_at, pulocationid, dolocationid, total) - 1 AS place,
        ceil(count(*) OVER () / 100) AS faults
    FROM accepted
)
SELECT
    if(
        place < faults,
        ['invalid_distance', 'invalid_time_order', 'missing_pickup_location', 'invalid_fare'][place % 4 + 1],
        'accepted'
    ) AS outcome,
    count(*) AS trips, round(sum(total), 2)::DOUBLE AS summed_total
FROM indexed GROUP BY ALL
