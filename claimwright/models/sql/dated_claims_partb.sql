-- Staged physician claims with the run and load that brought them: each source column under its staged name.
SELECT
    trim(rndrng_npi, ' ') AS provider_npi,
    trim(rndrng_prvdr_last_org_name, ' ') AS provider_name,
    trim(rndrng_prvdr_type, ' ') AS provider_specialty,
    trim(rndrng_prvdr_state_abrvtn, ' ') AS provider_state,
    trim(rndrng_prvdr_city, ' ') AS provider_city,
    trim(hcpcs_cd, ' ') AS hcpcs_code,
    trim(hcpcs_desc, ' ') AS hcpcs_description,
    trim(hcpcs_drug_ind, ' ') AS is_drug_indicator,
    tot_benes_number AS total_beneficiaries,
    tot_srvcs_number AS total_services,
    tot_bene_day_srvcs_number AS total_beneficiary_day_services,
    avg_mdcr_alowd_amt_number AS avg_medicare_allowed_amount,
    avg_submtd_chrg_number AS avg_submitted_charge,
    avg_mdcr_pymt_amt_number AS avg_medicare_payment,
    avg_mdcr_stdzd_amt_number AS avg_medicare_standardized_amount,
    year_number AS claim_year,
    run_date,
    loaded_at,
    total_services * avg_medicare_payment::DECIMAL(28, 2) AS paid
FROM typed_claims_partb
WHERE kept
