SELECT * FROM merged_zones
