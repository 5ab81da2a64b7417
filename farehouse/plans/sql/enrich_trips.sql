SELECT * EXCLUDE (trip_sk) FROM enriched
