SELECT * FROM gates WHERE check_name = 'location_keys_present'
