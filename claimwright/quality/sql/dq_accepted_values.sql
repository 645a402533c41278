WITH states (model_name, column_name, bad_value) AS (
    SELECT 'stg_claims_parta', 'provider_state', provider_state FROM stg_claims_parta
    UNION ALL
    SELECT 'stg_claims_partb', 'provider_state', provider_state FROM stg_claims_partb
    UNION ALL
    SELECT 'mart_ml_features', 'provider_state', provider_state FROM mart_ml_features
    UNION ALL
    SELECT 'mart_provider_utilization', 'state', state FROM mart_provider_utilization
),
unaccepted AS (
    SELECT * FROM states WHERE bad_value IS NOT NULL AND bad_value NOT IN (SELECT state_code FROM state_codes)
    UNION ALL
    SELECT 'stg_claims_partb', 'is_drug_indicator', is_drug_indicator FROM stg_claims_partb
    WHERE is_drug_indicator NOT IN ('Y', 'N')
)
SELECT *, count(*) AS row_count FROM unaccepted GROUP BY ALL
