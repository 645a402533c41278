WITH inpatient AS (
    SELECT
        provider_state, claim_year,
        count(DISTINCT provider_ccn) AS providers,
        sum(total_discharges)::BIGINT AS volume,
        sum(total_discharges * avg_medicare_payment::DECIMAL(28, 2)) AS paid
    FROM stg_claims_parta
    GROUP BY ALL
),
physician AS (
    SELECT
        provider_state, claim_year,
        count(DISTINCT provider_npi) AS providers, sum(total_services)::BIGINT AS volume, sum(paid) AS paid
    FROM dated_claims_partb
    GROUP BY ALL
)
SELECT
    coalesce(a.provider_state, b.provider_state) AS provider_state,
    coalesce(a.claim_year, b.claim_year) AS claim_year,
    coalesce(a.providers, 0) AS hospital_count,
    a.volume AS total_discharges,
    a.paid AS part_a_payment,
    coalesce(b.providers, 0) AS physician_count,
    b.volume AS total_services,
    b.paid AS part_b_payment,
    coalesce(a.paid, 0) / nullif(greatest(coalesce(a.paid, 0) + coalesce(b.paid, 0), 0), 0) AS part_a_share
FROM inpatient AS a
FULL JOIN physician AS b
    ON a.provider_state IS NOT DISTINCT FROM b.provider_state AND a.claim_year IS NOT DISTINCT FROM b.claim_year
