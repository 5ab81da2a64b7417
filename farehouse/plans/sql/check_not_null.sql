SELECT
    column_name, 'not_null' AS test, count(*) AS rows_tested, count(*) FILTER (is_null) AS failed_rows,
    if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (file_year, file_month)) IS NULL FROM yellow_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE is_null
)
GROUP BY column_name
