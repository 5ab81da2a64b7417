SELECT * FROM summary_by_stage
