SELECT * FROM hourly_mart ORDER BY pickup_date, pickup_hour
