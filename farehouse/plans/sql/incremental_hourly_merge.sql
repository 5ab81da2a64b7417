SELECT * EXCLUDE (stage) FROM hourly_by_stage WHERE stage = 'after'
