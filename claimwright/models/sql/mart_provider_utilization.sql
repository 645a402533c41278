WITH totals AS (
    SELECT
        provider_npi,
        sum(total_services)::BIGINT AS total_claims,
        sum(total_services * avg_medicare_allowed_amount::DECIMAL(28, 2)) AS total_allowed_amount,
        ((((sum(paid) * 200)::HUGEINT + total_claims) // (2 * total_claims))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
            AS avg_payment_per_claim,
        count(DISTINCT hcpcs_code) AS unique_procedures
    FROM dated_claims_partb
    GROUP BY provider_npi
)
SELECT
    provider_npi, provider_name, provider_specialty AS specialty, provider_state AS state,
    totals.* EXCLUDE (provider_npi),
    (rank() OVER (PARTITION BY provider_specialty ORDER BY total_allowed_amount DESC NULLS LAST))::INTEGER
        AS rank_in_specialty
FROM totals
JOIN stg_providers USING (provider_npi)
