WITH descriptions AS (
    SELECT hcpcs_code, claim_year, hcpcs_description
    FROM stg_claims_partb
    WHERE hcpcs_description IS NOT NULL
    GROUP BY hcpcs_code, claim_year, hcpcs_description
    QUALIFY row_number() OVER (PARTITION BY hcpcs_code, claim_year ORDER BY count(*) DESC, hcpcs_description) = 1
)
SELECT
    hcpcs_code, claim_year, descriptions.hcpcs_description,
    count(*) AS row_count,
    count(DISTINCT provider_npi) AS provider_count,
    sum(total_services)::BIGINT AS total_services,
    sum(total_beneficiaries)::BIGINT AS total_beneficiaries,
    sum(paid) AS total_payment,
    sum(total_services * avg_medicare_allowed_amount::DECIMAL(28, 2)) AS total_allowed_amount,
    sum(total_services * avg_submitted_charge::DECIMAL(28, 2)) AS total_submitted_charge,
    sum(paid) / sum(total_services) AS avg_payment_per_service
FROM dated_claims_partb
LEFT JOIN descriptions USING (hcpcs_code, claim_year)
GROUP BY ALL
