WITH yearly AS (
    SELECT
        provider_npi, provider_specialty, claim_year,
        min(provider_state) AS provider_state,
        count(DISTINCT hcpcs_code) AS procedure_diversity,
        sum(total_services)::BIGINT AS total_services,
        sum(avg_medicare_payment) * 100 / (count(*) * 100) AS avg_payment,
        stddev_samp(avg_medicare_payment) AS stddev_payment,
        avg(avg_medicare_allowed_amount) AS avg_allowed_amount,
        avg(avg_submitted_charge) / nullif(greatest(avg_allowed_amount, 0), 0) AS markup_ratio,
        sum(paid) / nullif(greatest(sum(total_beneficiaries), 0), 0) AS cost_per_beneficiary,
        sum(total_services * avg_medicare_allowed_amount::DECIMAL(28, 2)) AS total_allowed_amount
    FROM dated_claims_partb
    GROUP BY provider_npi, provider_specialty, claim_year
),
peers AS (
    SELECT provider_specialty, claim_year, avg(avg_payment) AS center, list_stddev_samp(list(avg_payment)) AS spread
    FROM yearly
    GROUP BY ALL
)
SELECT
    own.*,
    (rank() OVER (
        PARTITION BY own.provider_specialty, own.claim_year ORDER BY own.total_allowed_amount DESC NULLS LAST
    ))::INTEGER AS rank_in_specialty,
    (
        SELECT count(DISTINCT past.claim_year)::INTEGER FROM yearly AS past
        WHERE past.provider_npi = own.provider_npi AND past.claim_year <= own.claim_year
    ) AS years_active,
    own.total_services / earlier.total_services - 1 AS yoy_volume_change,
    (own.avg_payment - center) / nullif(spread, 0) AS payment_z_score,
    (round(abs(payment_z_score), 10) > 2) IS TRUE AS is_high_cost_outlier
FROM yearly AS own
LEFT JOIN peers USING (provider_specialty, claim_year)
LEFT JOIN yearly AS earlier
    ON earlier.provider_npi = own.provider_npi
    AND earlier.provider_specialty IS NOT DISTINCT FROM own.provider_specialty
    AND earlier.claim_year = own.claim_year - 1
