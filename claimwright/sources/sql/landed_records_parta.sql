SELECT
    pull_id, record_number, run_date,
    record['rndrng_prvdr_ccn'] AS rndrng_prvdr_ccn,
    record['rndrng_prvdr_org_name'] AS rndrng_prvdr_org_name,
    record['rndrng_prvdr_state_abrvtn'] AS rndrng_prvdr_state_abrvtn,
    record['drg_cd'] AS drg_cd,
    record['drg_desc'] AS drg_desc,
    record['tot_dschrgs'] AS tot_dschrgs,
    record['avg_submtd_cvrd_chrg'] AS avg_submtd_cvrd_chrg,
    record['avg_ttl_pymt_amt'] AS avg_ttl_pymt_amt,
    record['avg_mdcr_pymt_amt'] AS avg_mdcr_pymt_amt,
    coalesce(record['year'], strftime(run_date, '%Y')) AS year
FROM landed_values
WHERE dataset = 'part_a'
