-- Staged inpatient claims with the run and load that brought them.
SELECT
    trim(rndrng_prvdr_ccn, ' ') AS provider_ccn,
    trim(rndrng_prvdr_org_name, ' ') AS provider_name,
    trim(rndrng_prvdr_state_abrvtn, ' ') AS provider_state,
    trim(drg_cd, ' ') AS drg_code,
    trim(drg_desc, ' ') AS drg_description,
    tot_dschrgs_number AS total_discharges,
    avg_submtd_cvrd_chrg_number AS avg_covered_charge,
    avg_ttl_pymt_amt_number AS avg_total_payment,
    avg_mdcr_pymt_amt_number AS avg_medicare_payment,
    year_number AS claim_year,
    run_date,
    loaded_at
FROM typed_claims_parta
WHERE kept
