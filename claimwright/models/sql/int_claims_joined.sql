SELECT
    'part_b' AS claim_type,
    provider_npi AS provider_id,
    hcpcs_code AS service_code,
    claim_year,
    newest.provider_name,
    newest.provider_specialty,
    newest.provider_state,
    claim.provider_state AS claim_state,
    total_services AS volume,
    avg_submitted_charge AS avg_charge,
    avg_medicare_allowed_amount AS avg_allowed_amount,
    avg_medicare_payment AS avg_payment,
    try_cast(avg_medicare_allowed_amount::DECIMAL(38, 2) - avg_medicare_payment AS DECIMAL(18, 2)) AS payment_variance
FROM stg_claims_partb AS claim
JOIN stg_providers AS newest USING (provider_npi)
UNION ALL
SELECT
    'part_a', provider_ccn, drg_code, claim_year, provider_name, NULL, provider_state, provider_state,
    total_discharges, avg_covered_charge, NULL, avg_medicare_payment, NULL
FROM stg_claims_parta
