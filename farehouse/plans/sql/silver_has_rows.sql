SELECT * FROM gates WHERE check_name = 'silver_has_rows'
