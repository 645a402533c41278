-- Each procedure's figures over all years, with its commonest description.
WITH descriptions AS (
    SELECT hcpcs_code, hcpcs_description
    FROM stg_claims_partb
    WHERE hcpcs_description IS NOT NULL
    GROUP BY hcpcs_code, hcpcs_description
    QUALIFY row_number() OVER (PARTITION BY hcpcs_code ORDER BY count(*) DESC, hcpcs_description) = 1
)
SELECT
    hcpcs_code, descriptions.hcpcs_description,
    sum(total_services)::BIGINT AS total_services,
    sum(paid) AS total_payment,
    count(DISTINCT provider_npi) AS provider_count
FROM dated_claims_partb
LEFT JOIN descriptions USING (hcpcs_code)
GROUP BY ALL
