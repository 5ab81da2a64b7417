SELECT
    pickup_borough AS borough, isodow(pickup_at) > 5 AS is_weekend, pickup_hour, count(*) AS trips,
    3600 * sum(miles) / sum(seconds) AS mph,
    mph / (3600 * sum(sum(miles)) OVER whole / sum(sum(seconds)) OVER whole) AS speed_index
FROM accepted WHERE pickup_borough = dropoff_borough GROUP BY pickup_borough, is_weekend, pickup_hour
WINDOW whole AS (PARTITION BY pickup_borough)
