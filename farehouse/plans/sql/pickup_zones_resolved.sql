SELECT * FROM gates WHERE check_name = 'pickup_zones_resolved'
