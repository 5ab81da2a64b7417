SELECT
    date_trunc('month', pickup_at)::DATE AS pickup_month, pulocationid,
    count(*) FILTER (service = 'yellow') AS yellow_count, count(*) FILTER (service = 'green') AS green_count,
    count(*) FILTER (service = 'fhvhv') AS fhvhv_count,
    yellow_count / count(*) AS yellow_share, green_count / count(*) AS green_share, fhvhv_count / count(*) AS fhvhv_share,
    CASE WHEN yellow_count >= greatest(green_count, fhvhv_count) THEN 'yellow'
        WHEN green_count >= fhvhv_count THEN 'green' ELSE 'fhvhv' END AS leader
FROM all_services WHERE pickup_at IS NOT NULL AND pulocationid IS NOT NULL AND fare_amount >= 0
GROUP BY pickup_month, pulocationid
