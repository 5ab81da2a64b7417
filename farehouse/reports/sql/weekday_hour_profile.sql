WITH boroughs AS (SELECT DISTINCT pickup_borough FROM accepted SEMI JOIN calendar USING (pickup_date)),
hours AS (SELECT pickup_date, unnest(range(24)) AS pickup_hour FROM calendar),
grid AS (SELECT *, unnest((SELECT list(pickup_borough) FROM boroughs)) AS pickup_borough FROM hours),
hourly AS (
    SELECT pickup_borough, pickup_date, pickup_hour, count(pickup_at) AS pickups
    FROM grid LEFT JOIN accepted USING (pickup_borough, pickup_date, pickup_hour) GROUP BY ALL
)
SELECT
    pickup_borough, dayname(pickup_date) AS pickup_day_name, pickup_hour,
    sum(pickups)::BIGINT AS trips, count(*) AS days, avg(pickups) AS avg_trips, max(pickups) AS max_trips
FROM hourly GROUP BY ALL
