SELECT
    pull_id, record_number, run_date,
    record['rndrng_npi'] AS rndrng_npi,
    record['rndrng_prvdr_last_org_name'] AS rndrng_prvdr_last_org_name,
    record['rndrng_prvdr_type'] AS rndrng_prvdr_type,
    record['rndrng_prvdr_state_abrvtn'] AS rndrng_prvdr_state_abrvtn,
    record['rndrng_prvdr_city'] AS rndrng_prvdr_city,
    record['hcpcs_cd'] AS hcpcs_cd,
    record['hcpcs_desc'] AS hcpcs_desc,
    record['hcpcs_drug_ind'] AS hcpcs_drug_ind,
    record['tot_benes'] AS tot_benes,
    record['tot_srvcs'] AS tot_srvcs,
    record['tot_bene_day_srvcs'] AS tot_bene_day_srvcs,
    record['avg_mdcr_alowd_amt'] AS avg_mdcr_alowd_amt,
    record['avg_submtd_chrg'] AS avg_submtd_chrg,
    record['avg_mdcr_pymt_amt'] AS avg_mdcr_pymt_amt,
    record['avg_mdcr_stdzd_amt'] AS avg_mdcr_stdzd_amt,
    coalesce(record['year'], strftime(run_date, '%Y')) AS year
FROM landed_values
WHERE dataset = 'part_b'
