WITH bills AS (
    SELECT file_year, file_month, vendorid, round(total, 2) - list_sum([
        round(try_cast(charge AS DECIMAL(18, 6)), 2) FOR charge IN [
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee
        ]
    ]) AS residual
    FROM accepted
)
SELECT
    file_year, file_month, vendorid, count(*) AS trips, count(*) FILTER (residual = 0) AS balanced_trips,
    count(*) FILTER (residual > 0) AS over_trips, count(*) FILTER (residual < 0) AS under_trips,
    sum(greatest(residual, 0))::DOUBLE AS over_amount, sum(greatest(-residual, 0))::DOUBLE AS under_amount
FROM bills GROUP BY ALL
