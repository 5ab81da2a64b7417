SELECT
    pulocationid, dolocationid,
    if(isodow(pickup_at) <= 5 AND pickup_hour IN (7, 8, 9, 16, 17, 18), 'peak', 'off_peak') AS period,
    count(*) AS trips, quantile_cont(seconds, 0.5) AS p50_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds, quantile_cont(seconds, 0.99) AS p99_seconds
FROM accepted GROUP BY ALL
