SELECT * EXCLUDE (paid) FROM dated_claims_partb
