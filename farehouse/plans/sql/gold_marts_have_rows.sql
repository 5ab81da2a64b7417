SELECT * FROM gates WHERE check_name = 'gold_marts_have_rows'
