SELECT
    source.* EXCLUDE (file_year, file_month) REPLACE (passenger_count AS passenger_count, ratecodeid AS ratecodeid),
    cordon_fee, file_year, file_month, rejection_reason
FROM cabs WHERE feed = 'late' AND NOT ok
