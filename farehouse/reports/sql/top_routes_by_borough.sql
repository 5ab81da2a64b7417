SELECT
    pickup_month, pickup_borough,
    row_number() OVER (
        PARTITION BY pickup_month, pickup_borough ORDER BY round(sum(total), 2) DESC, pulocationid, dolocationid
    )::INT AS position,
    pulocationid, dolocationid, count(*) AS trips, round(sum(total), 2)::DOUBLE AS gross_revenue
FROM accepted GROUP BY pickup_month, pickup_borough, pulocationid, dolocationid QUALIFY position <= 10
