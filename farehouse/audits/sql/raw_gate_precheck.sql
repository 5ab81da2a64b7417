WITH counts AS (
    SELECT
        file_year, file_month, count(*) AS rows_tested,
        count(*) FILTER (fare_amount < 0 OR total_amount < 0) AS no_negative_amounts,
        count(*) FILTER (duration_minutes < 1 OR duration_minutes > 360) AS valid_trip_duration,
        count(*) FILTER (NOT (trip_distance > 0 AND trip_distance <= 100)) AS valid_distance,
        count(*) - count(pulocationid + dolocationid) AS location_keys_present
    FROM yellow GROUP BY ALL
)
SELECT file_year, file_month, check_name, rows_tested, failed_rows, if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (file_year, file_month, rows_tested)) INTO NAME check_name VALUE failed_rows)
