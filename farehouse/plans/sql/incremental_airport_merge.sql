SELECT * EXCLUDE (stage) FROM airport_by_stage WHERE stage = 'after'
