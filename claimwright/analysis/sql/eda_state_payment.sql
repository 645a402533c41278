SELECT
    provider_state,
    count(DISTINCT provider_npi) AS provider_count,
    sum(total_services)::BIGINT AS total_services,
    sum(paid) AS total_payment,
    sum(paid) / sum(total_services) AS payment_per_service,
    sum(paid) / nullif(sum(sum(paid)) OVER (), 0) AS payment_share,
    sum(paid) FILTER (avg_medicare_standardized_amount IS NOT NULL)
        / nullif(greatest(sum(total_services * avg_medicare_standardized_amount::DECIMAL(28, 2)), 0), 0) AS price_index
FROM dated_claims_partb
GROUP BY provider_state
