SELECT *, (SELECT min(status) FROM gates) AS run_status
FROM (
    SELECT table_name, row_count FROM mart_sizes
    UNION ALL SELECT 'bronze.yellow_trips', raw_rows FROM summary
    UNION ALL SELECT 'bronze.taxi_zones', count(*) FROM taxi_zones
    UNION ALL SELECT 'silver.yellow_trips_clean', clean_rows FROM summary
    UNION ALL SELECT 'silver.yellow_trips_rejected', rejected_rows FROM summary
)
