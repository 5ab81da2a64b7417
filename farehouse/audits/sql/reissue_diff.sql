SELECT
    * EXCLUDE (is_new, cordon_fee), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (
    SELECT *, false AS is_new FROM yellow_trips SEMI JOIN yellow_late_files USING (file_year, file_month)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM yellow_late_files SEMI JOIN yellow_trips USING (file_year, file_month)
)
GROUP BY ALL HAVING old_copies <> new_copies
