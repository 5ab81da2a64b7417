SELECT
    vendorid, pickup_date, count(*) AS raw_rows, count(*) FILTER (NOT ok) AS rejected_rows,
    100 * avg(ok::INT) AS acceptance_rate_pct, raw_rows >= 10 AND 20 * rejected_rows > raw_rows AS is_alert
FROM yellow GROUP BY vendorid, pickup_date
