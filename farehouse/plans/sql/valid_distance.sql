SELECT * FROM gates WHERE check_name = 'valid_distance'
