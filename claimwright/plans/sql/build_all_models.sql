WITH built (model_name, layer, row_count, total) AS (
    SELECT 'stg_claims_parta', 'staging', count(*), sum(total_discharges) FROM stg_claims_parta
    UNION ALL
    SELECT 'stg_claims_partb', 'staging', count(*), sum(total_services) FROM stg_claims_partb
    UNION ALL
    SELECT 'stg_providers', 'staging', count(*), sum(years_active) FROM stg_providers
    UNION ALL
    SELECT 'int_claims_joined', 'intermediate', count(*), sum(volume) FROM int_claims_joined
    UNION ALL
    SELECT 'int_procedure_rollup', 'intermediate', count(*), sum(total_services) FROM int_procedure_rollup
    UNION ALL
    SELECT 'mart_provider_utilization', 'marts', count(*), sum(total_claims) FROM mart_provider_utilization
    UNION ALL
    SELECT 'mart_procedure_benchmarks', 'marts', count(*), sum(total_services) FROM mart_procedure_benchmarks
    UNION ALL
    SELECT 'mart_ml_features', 'marts', count(*), sum(total_services) FROM mart_ml_features
)
SELECT model_name, layer, row_count, coalesce(total, 0)::BIGINT AS control_total FROM built
