SELECT * EXCLUDE (stage) FROM zones_by_stage WHERE stage = 'after'
