SELECT
    pickup_month, count(*) AS trips, count(DISTINCT file_start) AS source_files,
    count(*) FILTER (file_start <> pickup_month) AS moved_trips,
    min(pickup_at) AS first_pickup_at, max(pickup_at) AS last_pickup_at, round(sum(total), 2)::DOUBLE AS gross_revenue
FROM accepted GROUP BY pickup_month
