-- The provider, code and year of every landed record of both datasets.
SELECT 'part_a' AS dataset, rndrng_prvdr_ccn AS provider_id, drg_cd AS service_code, year, run_date
FROM landed_records_parta
UNION ALL
SELECT 'part_b', rndrng_npi, hcpcs_cd, year, run_date FROM landed_records_partb
