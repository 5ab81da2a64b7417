SELECT
    'pickup_at' AS column_name, 'unique' AS test, (SELECT count(*) FROM yellow) AS rows_tested,
    count(pickup_at) AS failed_rows, if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM (SELECT pickup_at FROM yellow GROUP BY pickup_at HAVING count(*) > 1)
