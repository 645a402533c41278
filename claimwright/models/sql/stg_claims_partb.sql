SELECT * EXCLUDE (run_date, loaded_at, paid) FROM dated_claims_partb
