SELECT rndrng_npi, hcpcs_cd, tot_srvcs, avg_mdcr_pymt_amt, year, run_date, reasons
FROM typed_claims_partb
WHERE NOT kept
