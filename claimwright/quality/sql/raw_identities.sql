-- The provider, code and year of every raw row of both datasets.
SELECT 'part_a' AS dataset, rndrng_prvdr_ccn AS provider_id, drg_cd AS service_code, year, run_date FROM claims_part_a
UNION ALL
SELECT 'part_b', rndrng_npi, hcpcs_cd, year, run_date FROM claims_part_b
