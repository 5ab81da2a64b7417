SELECT
    file_year, file_month, pickup_borough,
    count(*) AS raw_rows, count(*) FILTER (ok) AS clean_rows, count(*) FILTER (NOT ok) AS rejected_rows,
    count(*) FILTER (ok AND trip_type = 1) AS street_hail_trips,
    count(*) FILTER (ok AND trip_type = 2) AS dispatched_trips,
    round(sum(total) FILTER (ok), 2)::DOUBLE AS gross_revenue
FROM cabs WHERE feed = 'green' GROUP BY ALL
