WITH nulls AS (
    SELECT 'stg_claims_parta' AS model_name, count(*) AS row_count, count(*) - count(COLUMNS(
        ['provider_ccn', 'provider_state', 'drg_code', 'total_discharges', 'avg_medicare_payment']
    )) FROM stg_claims_parta
    UNION ALL BY NAME
    SELECT 'stg_claims_partb' AS model_name, count(*) AS row_count, count(*) - count(COLUMNS(
        ['provider_npi', 'provider_specialty', 'provider_state', 'hcpcs_code', 'total_services', 'avg_medicare_payment']
    )) FROM stg_claims_partb
    UNION ALL BY NAME
    SELECT 'mart_provider_utilization' AS model_name, count(*) AS row_count, count(*) - count(COLUMNS(
        ['provider_npi', 'specialty', 'state']
    )) FROM mart_provider_utilization
    UNION ALL BY NAME
    SELECT 'mart_procedure_benchmarks' AS model_name, count(*) AS row_count, count(*) - count(COLUMNS(
        ['hcpcs_code', 'claim_year']
    )) FROM mart_procedure_benchmarks
    UNION ALL BY NAME
    SELECT 'mart_ml_features' AS model_name, count(*) AS row_count, count(*) - count(COLUMNS(
        ['provider_npi', 'provider_specialty', 'claim_year']
    )) FROM mart_ml_features
)
SELECT model_name, column_name, row_count, null_count, null_count = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model_name, row_count)) INTO NAME column_name VALUE null_count)
