SELECT
    service, file_year, file_month,
    ((file_year - year(pickup_at)) * 12 + file_month - month(pickup_at))::INT AS months_late, count(*) AS trips,
    trips / sum(trips) OVER (PARTITION BY service, file_year, file_month) AS share_of_file
FROM all_services GROUP BY service, file_year, file_month, months_late
