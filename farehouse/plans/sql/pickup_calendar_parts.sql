SELECT pickup_at, pickup_date, pickup_hour, pickup_day_name FROM yellow
