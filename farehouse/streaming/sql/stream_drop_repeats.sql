SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM yellow_trips
