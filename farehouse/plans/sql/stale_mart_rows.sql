WITH silver AS (
    SELECT *, feed = 'late' AS is_appended FROM cabs
    WHERE ok AND (feed = 'yellow' OR (feed = 'late' AND file_start NOT IN (SELECT file_start FROM yellow)))
),
mart_rows (table_name, was_stored, has_appended) AS (
    SELECT 'gold.mart_hourly_demand', bool_or(NOT is_appended), bool_or(is_appended)
    FROM silver GROUP BY pickup_date, pickup_hour
    UNION ALL
    SELECT 'gold.mart_zone_revenue', bool_or(NOT is_appended), bool_or(is_appended)
    FROM silver GROUP BY pickup_borough, pickup_zone
    UNION ALL
    SELECT 'gold.mart_airport_trips', bool_or(NOT is_appended), bool_or(is_appended)
    FROM silver WHERE at_airport GROUP BY pickup_date
)
SELECT
    table_name, row_count AS stored_rows, count(*) FILTER (NOT was_stored) AS missing_rows, 0::BIGINT AS surplus_rows,
    count(*) FILTER (was_stored AND has_appended) AS outdated_rows,
    if(missing_rows + outdated_rows = 0, 'PASS', 'FAIL') AS status
FROM mart_sizes LEFT JOIN mart_rows USING (table_name) GROUP BY table_name, row_count
