SELECT
    file_year, file_month, count(*) FILTER (ok) AS clean_rows,
    count(*) FILTER (ok AND duration_minutes = 0) AS zero_duration_trips,
    count(DISTINCT pickup_borough) FILTER (ok AND pickup_zone = 'Unknown') AS unknown_zone_rows,
    count(*) FILTER (ok AND at_airport) AS airport_trips,
    if(zero_duration_trips + unknown_zone_rows = 0 AND airport_trips > 0, 'released', 'blocked') AS status,
    if(status = 'released', count(DISTINCT (pickup_date, pickup_hour)) FILTER (ok), 0) AS published_hourly_rows
FROM yellow GROUP BY file_year, file_month
