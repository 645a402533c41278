-- The landed physician records that staging would keep, with their keys and main figures.
WITH numbers AS (
    SELECT
        run_date, rndrng_npi, hcpcs_cd,
        CASE WHEN regexp_full_match(
            COLUMNS('^(tot_srvcs|avg_mdcr_pymt_amt|year)$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN try_cast(COLUMNS('^(tot_srvcs|avg_mdcr_pymt_amt|year)$') AS DECIMAL(38, 20)) END AS '\1'
    FROM landed_records_partb
)
SELECT
    trim(rndrng_npi, ' ') AS provider_npi,
    trim(hcpcs_cd, ' ') AS hcpcs_code,
    try_cast(round(year) AS INTEGER) AS claim_year,
    try_cast(round(tot_srvcs) AS INTEGER) AS total_services,
    try_cast(round(avg_mdcr_pymt_amt, 2) AS DECIMAL(18, 2)) AS avg_medicare_payment,
    run_date
FROM numbers
WHERE rndrng_npi IS NOT NULL AND hcpcs_cd IS NOT NULL
    AND total_services > 0 AND avg_medicare_payment >= 0 AND claim_year BETWEEN 2013 AND year(current_date)
