SELECT
    file_year, file_month, column_name,
    count(*) FILTER (NOT isfinite(amount)) AS raw_rows, count(*) FILTER (ok AND NOT isfinite(amount)) AS accepted_rows
FROM yellow UNPIVOT INCLUDE NULLS (
    amount FOR column_name IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, total_amount
    )
)
GROUP BY file_year, file_month, column_name
