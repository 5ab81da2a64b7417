SELECT pulocationid, dolocationid, count(*) AS approx_trips, sum(approx_trips) OVER ()::BIGINT AS total_trips
FROM all_services WHERE pulocationid + dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid QUALIFY approx_trips * 1000 >= total_trips
