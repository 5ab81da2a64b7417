SELECT * FROM zone_release
