SELECT * FROM gates WHERE check_name = 'trip_key_unique'
