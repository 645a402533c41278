SELECT
    provider_npi, provider_name, provider_specialty, provider_state, provider_city,
    min(claim_year) OVER provider AS first_year,
    max(claim_year) OVER provider AS last_year,
    (count(DISTINCT claim_year) OVER provider)::INTEGER AS years_active
FROM stg_claims_partb
WINDOW provider AS (PARTITION BY provider_npi)
QUALIFY row_number() OVER (
    PARTITION BY provider_npi ORDER BY claim_year DESC, provider_name, provider_specialty, provider_state, provider_city
) = 1
