-- The columns that each dataset must have, is further expected to have, and that staging also reads.
SELECT
    'part_a' AS dataset,
    ['rndrng_prvdr_ccn', 'rndrng_prvdr_state_abrvtn', 'drg_cd', 'tot_dschrgs', 'avg_mdcr_pymt_amt'] AS required,
    ['rndrng_prvdr_org_name', 'drg_desc', 'avg_submtd_cvrd_chrg', 'avg_ttl_pymt_amt'] AS expected,
    ['year'] AS staged
UNION ALL
SELECT
    'part_b',
    ['rndrng_npi', 'rndrng_prvdr_type', 'rndrng_prvdr_state_abrvtn', 'hcpcs_cd', 'tot_srvcs', 'avg_mdcr_pymt_amt'],
    ['rndrng_prvdr_last_org_name', 'hcpcs_desc', 'tot_benes', 'avg_mdcr_alowd_amt'],
    ['rndrng_prvdr_city', 'hcpcs_drug_ind', 'tot_bene_day_srvcs', 'avg_submtd_chrg', 'avg_mdcr_stdzd_amt', 'year']
