WITH offered AS (
    SELECT 'yellow_late_files' AS candidate, column_name, column_type FROM (DESCRIBE yellow_late_files)
    UNION ALL SELECT 'green_trips', column_name, column_type FROM (DESCRIBE green_trips)
),
expected AS (
    SELECT unnest(['yellow_late_files', 'green_trips']) AS candidate, column_name, column_type
    FROM (DESCRIBE yellow_trips)
),
cells AS (
    UNPIVOT (
        SELECT 'yellow_late_files' AS candidate, COLUMNS(*)::VARCHAR FROM yellow_late_files
        UNION ALL BY NAME SELECT 'green_trips' AS candidate, COLUMNS(*)::VARCHAR FROM green_trips
    ) ON COLUMNS(* EXCLUDE (candidate)) INTO NAME column_name VALUE cell
),
changes AS (
    SELECT
        candidate, column_name, expected.column_type LIKE '%INT%' AS was_whole,
        CASE
            WHEN expected.column_type IS NULL THEN 'added'
            WHEN offered.column_type IS NULL THEN 'missing'
            WHEN expected.column_type = offered.column_type THEN 'same'
            WHEN list_has_all(['INTEGER', 'BIGINT', 'DOUBLE'], [expected.column_type, offered.column_type]) THEN 'numeric'
            ELSE 'incompatible'
        END AS change
    FROM expected FULL JOIN offered USING (candidate, column_name)
    WHERE column_name NOT IN ('file_year', 'file_month')
)
SELECT
    candidate, column_name, change,
    change IN ('missing', 'incompatible') AND column_name IN (
        'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'pulocationid',
        'dolocationid', 'payment_type', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount', 'ratecodeid'
    ) AS breaks_build,
    count(cell) AS filled_rows,
    count(*) FILTER (change = 'numeric' AND was_whole AND try_cast(cell AS DOUBLE) % 1 <> 0) AS lossy_rows
FROM changes LEFT JOIN cells USING (candidate, column_name) GROUP BY candidate, column_name, change
