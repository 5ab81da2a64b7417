SELECT * RENAME (file_year AS year, file_month AS month) FROM yellow_trips
