SELECT
    provider_specialty, claim_year,
    sum(volume)::BIGINT AS total_services,
    sum(volume * avg_allowed_amount::DECIMAL(28, 2)) AS total_allowed_amount,
    sum(volume * payment_variance::DECIMAL(28, 2)) AS total_variance,
    count(*) FILTER (payment_variance < 0) AS overpaid_rows,
    total_variance / nullif(greatest(total_allowed_amount, 0), 0) AS variance_share
FROM (
    SELECT
        provider_specialty, claim_year, total_services AS volume, avg_medicare_allowed_amount AS avg_allowed_amount,
        try_cast(avg_medicare_allowed_amount::DECIMAL(28, 2) - avg_medicare_payment AS DECIMAL(18, 2)) AS payment_variance
    FROM stg_claims_partb
)
WHERE payment_variance IS NOT NULL
GROUP BY provider_specialty, claim_year
