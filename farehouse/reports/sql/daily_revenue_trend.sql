WITH grid AS (SELECT DISTINCT pickup_borough, unnest((SELECT list(pickup_date) FROM calendar)) AS pickup_date FROM zone_mart
    WHERE pickup_borough IN (SELECT pickup_borough FROM accepted SEMI JOIN calendar USING (pickup_date))),
daily AS (
    SELECT pickup_borough, pickup_date, count(total) AS trips, ifnull(sum(total), 0) AS revenue
    FROM grid LEFT JOIN accepted USING (pickup_borough, pickup_date) GROUP BY ALL
)
SELECT
    pickup_borough, day.pickup_date, day.trips, round(day.revenue, 2)::DOUBLE AS gross_revenue,
    round(sum(past.revenue) FILTER (last_day(past.pickup_date) = last_day(day.pickup_date)), 2)::DOUBLE AS month_to_date,
    avg(round(past.revenue, 2)) FILTER (past.pickup_date > day.pickup_date - 7) AS avg_7d,
    gross_revenue / nullif(max(round(past.revenue, 2)) FILTER (past.pickup_date = day.pickup_date - 7), 0) AS week_ratio
FROM daily day JOIN daily past USING (pickup_borough)
WHERE past.pickup_date <= day.pickup_date GROUP BY pickup_borough, day.pickup_date, day.trips, day.revenue
