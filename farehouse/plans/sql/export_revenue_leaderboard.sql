SELECT row_number() OVER (ORDER BY gross_revenue DESC, pickup_borough, pickup_zone) AS position, * FROM zone_mart
