SELECT
    pickup_date, pickup_borough, pickup_zone, count(*) AS airport_trips,
    round(sum(total), 2)::DOUBLE AS airport_revenue,
    round(avg(try_cast(round(tip_share * 1e4) AS BIGINT))) / 1e4 AS avg_tip_rate,
    round(sum(duration_minutes) * 100 / count(*)) / 100 AS avg_duration_minutes
FROM accepted WHERE at_airport GROUP BY ALL
