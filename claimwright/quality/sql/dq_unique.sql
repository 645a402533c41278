WITH three_part_keys (model_name, provider_id, second_key, claim_year) AS (
    SELECT 'stg_claims_parta', provider_ccn, drg_code, claim_year FROM stg_claims_parta
    UNION ALL
    SELECT 'stg_claims_partb', provider_npi, hcpcs_code, claim_year FROM stg_claims_partb
    UNION ALL
    SELECT 'mart_ml_features', provider_npi, provider_specialty, claim_year FROM mart_ml_features
),
whole_keys AS (
    SELECT * FROM three_part_keys WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'mart_provider_utilization', provider_npi, NULL, NULL FROM mart_provider_utilization
)
SELECT *, count(*) AS row_count FROM whole_keys GROUP BY ALL HAVING count(*) > 1
