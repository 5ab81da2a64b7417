SELECT
    vendorid, pickup_at, dropoff_at, pulocationid, dolocationid, file_year, file_month,
    total_amount, fare_amount, tip_amount, count(*) OVER trip AS records
FROM accepted
WINDOW trip AS (PARTITION BY vendorid, pickup_at, dropoff_at, pulocationid, dolocationid)
QUALIFY row_number() OVER (
    trip ORDER BY file_start DESC, total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST
) = 1
