SELECT
    ['zone', 'borough', 'city'][1 + grouping(pickup_zone) + grouping(pickup_borough)] AS level,
    pickup_month, pickup_borough, pickup_zone, count(*) AS trips, round(sum(total), 2)::DOUBLE AS gross_revenue,
    avg(total) AS avg_ticket, count(DISTINCT (pulocationid, dolocationid)) AS routes
FROM accepted GROUP BY ROLLUP (pickup_month), ROLLUP (pickup_borough, pickup_zone) HAVING trips > 0
