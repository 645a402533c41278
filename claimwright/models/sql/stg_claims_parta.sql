SELECT * EXCLUDE (run_date, loaded_at) FROM dated_claims_parta
