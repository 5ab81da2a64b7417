SELECT
    pickup_date, count(*) FILTER (NOT is_late) AS trips, round(sum(if(is_late, 0, total)), 2)::DOUBLE AS gross_revenue,
    count(*) FILTER (is_late) AS late_trips, round(sum(if(is_late, total, 0)), 2)::DOUBLE AS late_revenue
FROM (SELECT *, file_start - pickup_date > 7 AS is_late FROM accepted) GROUP BY pickup_date
