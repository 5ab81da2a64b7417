SELECT * FROM gates WHERE check_name = 'valid_trip_duration'
