WITH editions AS (
    SELECT *, feed = 'late' OR file_start NOT IN (SELECT file_start FROM cabs WHERE feed = 'late') AS is_current
    FROM cabs WHERE feed IN ('yellow', 'late') AND ok
)
SELECT
    pickup_date,
    count(*) FILTER (is_current) AS trips,
    ifnull(round(sum(total) FILTER (is_current), 2), 0)::DOUBLE AS gross_revenue,
    count(*) FILTER (NOT is_current) AS superseded_trips,
    ifnull(round(sum(total) FILTER (NOT is_current), 2), 0)::DOUBLE AS superseded_revenue
FROM editions GROUP BY pickup_date
