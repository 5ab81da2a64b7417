SELECT
    (SELECT min(status) FROM gates) AS status,
    (SELECT list(struct_pack(name := check_name, status := gates.status, failed_rows) ORDER BY place)
     FROM gates JOIN gate_failures USING (check_name, failed_rows)) AS checks,
    struct_pack(
        raw_rows, clean_rows, rejected_rows, acceptance_rate_pct, pickup_zones, airport_trips, gross_revenue
    ) AS metrics,
    (SELECT list(struct_pack(table_name, row_count) ORDER BY place) FROM mart_sizes) AS mart_row_counts
FROM summary
