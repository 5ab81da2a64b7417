WITH records AS (
    SELECT
        *,
        date_trunc('month', pickup_at)::DATE AS pickup_month,
        make_date(file_year, file_month, 1) AS file_start,
        date_diff('month', pickup_month, file_start) AS months_late,
        date_diff('month', pickup_month, max(file_start) OVER (PARTITION BY service))::INT AS months_old
    FROM all_services
    QUALIFY months_old >= 0 AND pickup_month >= min(file_start) OVER (PARTITION BY service)
),
known AS (
    SELECT
        service, pickup_month, months_old, age,
        count(*) FILTER (months_late <= age) AS trips, count(*) FILTER (months_late <= age + 1) AS next_trips
    FROM records, unnest(range(months_old + 1)) AS ages (age)
    WHERE dropoff_at > pickup_at AND dropoff_at < date_trunc('minute', pickup_at) + INTERVAL 361 MINUTE
        AND trip_distance BETWEEN 0.1 AND 100 AND fare_amount >= 0 AND total_amount BETWEEN 0 AND 1000
        AND pulocationid + dolocationid IS NOT NULL
    GROUP BY ALL HAVING trips > 0
),
growth AS (SELECT service, age, sum(next_trips) / sum(trips) AS factor FROM known WHERE age < months_old GROUP BY ALL)
SELECT k.service, pickup_month, months_old, trips, trips * (ifnull(product(factor), 1) - 1) AS expected_late_trips
FROM known k LEFT JOIN growth g ON g.service = k.service AND g.age >= k.age
WHERE k.age = months_old GROUP BY k.service, pickup_month, months_old, trips
