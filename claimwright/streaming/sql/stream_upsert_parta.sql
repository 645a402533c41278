SELECT
    provider_ccn, drg_code, claim_year, total_discharges, avg_medicare_payment, run_date, loaded_at,
    count(*) OVER (PARTITION BY provider_ccn, drg_code, claim_year) AS version_count
FROM dated_claims_parta
WHERE claim_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY provider_ccn, drg_code, claim_year
    ORDER BY run_date DESC, loaded_at DESC, total_discharges DESC NULLS LAST, avg_medicare_payment DESC NULLS LAST
) = 1
