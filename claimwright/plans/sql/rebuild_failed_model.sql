SELECT
    model_name,
    CASE WHEN model_name IN ('stg_providers', 'int_claims_joined', 'mart_provider_utilization')
        THEN 'rebuilt' ELSE 'kept'
    END AS action,
    row_count,
    control_total
FROM build_all_models
