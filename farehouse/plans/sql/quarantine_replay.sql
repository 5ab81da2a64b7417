WITH rejudged AS (
    SELECT *, (
        seconds > 0 AND duration_minutes <= 720 AND trip_distance BETWEEN 0 AND 100
        AND list_has_all(['duration_over_360_minutes', 'invalid_distance'], labels)
    ) IS TRUE AS ok_now
    FROM yellow
)
SELECT
    file_year, file_month, count(*) FILTER (ok) AS clean_before, count(*) FILTER (NOT ok) AS rejected_before,
    count(*) FILTER (ok_now AND NOT ok) AS recovered_rows,
    round(sum(if(ok_now AND NOT ok, total, 0)), 2)::DOUBLE AS recovered_revenue,
    count(*) FILTER (ok_now) AS clean_after, count(*) FILTER (NOT ok_now) AS rejected_after
FROM rejudged GROUP BY ALL
