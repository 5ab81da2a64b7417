SELECT * FROM gates WHERE check_name = 'no_negative_amounts'
