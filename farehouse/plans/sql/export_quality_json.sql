SELECT
    (SELECT min(status) FROM gates) AS status,
    raw_rows, clean_rows, rejected_rows, acceptance_rate_pct, pickup_zones, airport_trips, gross_revenue
FROM summary
