SELECT file_year, file_month, 'landed' AS status, count(*) AS landed_rows FROM green_trips GROUP BY ALL
