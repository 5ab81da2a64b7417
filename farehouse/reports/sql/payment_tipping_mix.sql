SELECT
    pickup_month, pickup_borough, count(*) FILTER (payment_method = 'Credit card') AS card_trips,
    count(*) FILTER (payment_method = 'Cash') AS cash_trips, count(*) FILTER (payment_method = 'Other') AS other_trips,
    avg((tip_amount > 0)::INT) FILTER (payment_type = 1 AND total > 0) AS tipped_share,
    avg(tip_share) FILTER (payment_type = 1) AS avg_tip_rate
FROM accepted GROUP BY ALL
