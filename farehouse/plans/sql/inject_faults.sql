WITH indexed AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY pickup_at, pulocationid, dolocationid, total_amount, dropoff_at, trip_distance, fare_amount
        ) - 1 AS row_index,
        if(row_index < ceil(count(*) OVER () / 100), row_index % 4, -1) AS fault
    FROM accepted
)
SELECT
    row_index, tpep_pickup_datetime, if(fault = 2, NULL, pulocationid) AS pulocationid, dolocationid, total_amount,
    if(fault = 1, pickup_at, dropoff_at) AS tpep_dropoff_datetime,
    if(fault = 0, -1, trip_distance) AS trip_distance, if(fault = 3, -10, fare_amount) AS fare_amount
FROM indexed
