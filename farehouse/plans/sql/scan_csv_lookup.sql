SELECT
    locationid::INT AS locationid, borough, zone, service_zone,
    (SELECT count(*) FROM yellow_trips WHERE pulocationid = locationid) AS pickups
FROM taxi_zones
