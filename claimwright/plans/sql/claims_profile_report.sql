WITH sections (section_name, row_count, total) AS (
    SELECT 'eda_column_profile', count(*), sum(null_count) FROM eda_column_profile
    UNION ALL
    SELECT 'eda_payment_histogram', count(*), sum(row_count) FROM eda_payment_histogram
    UNION ALL
    SELECT 'top_procedures_by_volume', count(*), sum(total_services) FROM top_procedures_by_volume
    UNION ALL
    SELECT 'top_procedures_by_cost', count(*), sum(total_services) FROM top_procedures_by_cost
    UNION ALL
    SELECT 'eda_state_payment', count(*), sum(provider_count) FROM eda_state_payment
    UNION ALL
    SELECT 'eda_correlations', count(*), sum(pair_count) FROM eda_correlations
)
SELECT section_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM sections
