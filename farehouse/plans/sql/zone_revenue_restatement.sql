WITH named AS (
    SELECT false AS is_new, pickup_borough, pickup_zone, total FROM accepted
    UNION ALL
    SELECT true, ifnull(borough, 'Unknown'), ifnull(zone, 'Unknown'), total
    FROM accepted LEFT JOIN merged_zones ON locationid = pulocationid
)
SELECT
    pickup_borough, pickup_zone, count(*) FILTER (NOT is_new) AS old_trips, count(*) FILTER (is_new) AS new_trips,
    round(sum(if(is_new, 0, total)), 2)::DOUBLE AS old_revenue,
    round(sum(if(is_new, total, 0)), 2)::DOUBLE AS new_revenue
FROM named GROUP BY ALL
