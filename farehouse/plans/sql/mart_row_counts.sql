SELECT table_name, row_count AS rows FROM mart_sizes
