WITH binned AS (
    SELECT
        file_start, unnest(['trip_distance', 'total_amount', 'duration_minutes']) AS measure,
        least(floor(unnest([trip_distance, total_amount / 5, duration_minutes / 5])), 19) AS own_bin
    FROM accepted
),
shares AS (
    SELECT file_start, measure, bin, count(*) AS trips, (count(*) FILTER (own_bin = bin) + 1) / (count(*) + 20) AS share
    FROM (SELECT *, unnest(range(20)) AS bin FROM binned) GROUP BY ALL
)
SELECT
    year(now.file_start)::INT AS file_year, month(now.file_start)::INT AS file_month, measure, now.trips,
    earlier.trips AS previous_trips, sum((now.share - earlier.share) * ln(now.share / earlier.share)) AS psi
FROM shares now JOIN shares earlier USING (measure, bin)
WHERE earlier.file_start + INTERVAL 1 MONTH = now.file_start GROUP BY ALL
