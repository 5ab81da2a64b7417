SELECT * FROM zone_mart ORDER BY gross_revenue DESC, pickup_borough, pickup_zone
