WITH priced AS (
    SELECT *, sum(paid) OVER procedure_year / sum(total_services) OVER procedure_year AS national_price
    FROM dated_claims_partb
    WINDOW procedure_year AS (PARTITION BY hcpcs_code, claim_year)
)
SELECT
    provider_npi, claim_year,
    sum(total_services)::BIGINT AS total_services,
    sum(paid) AS actual_payment,
    sum(total_services * national_price) AS expected_payment,
    actual_payment / nullif(expected_payment, 0) AS cost_index
FROM priced
GROUP BY provider_npi, claim_year
