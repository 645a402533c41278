WITH yearly AS (
    SELECT provider_npi, claim_year, provider_name, provider_specialty, provider_state
    FROM stg_claims_partb
    QUALIFY row_number() OVER (
        PARTITION BY provider_npi, claim_year ORDER BY provider_name, provider_specialty, provider_state
    ) = 1
),
islands AS (
    SELECT *, claim_year - row_number() OVER (
        PARTITION BY provider_npi, provider_name, provider_specialty, provider_state ORDER BY claim_year
    ) AS island
    FROM yearly
)
SELECT
    provider_npi,
    min(claim_year) AS from_year,
    max(claim_year) AS to_year,
    (row_number() OVER (PARTITION BY provider_npi ORDER BY min(claim_year)))::INTEGER AS version_number,
    provider_name, provider_specialty, provider_state,
    row_number() OVER (PARTITION BY provider_npi ORDER BY min(claim_year) DESC) = 1 AS is_current
FROM islands
GROUP BY provider_npi, provider_name, provider_specialty, provider_state, island
