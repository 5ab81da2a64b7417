WITH ends AS (
    SELECT pulocationid AS airport_id, 'from' AS direction, dropoff_borough AS other_borough, pickup_at AS moment, *
    FROM accepted
    UNION ALL SELECT dolocationid, 'to', pickup_borough, dropoff_at, * FROM accepted
)
SELECT
    airport_id, direction, other_borough, hour(moment) AS hour_of_day, count(*) AS trips,
    round(sum(total), 2)::DOUBLE AS gross_revenue, avg(duration_minutes) AS avg_duration_minutes
FROM ends WHERE airport_id IN (132, 138) GROUP BY ALL
