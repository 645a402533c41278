WITH entries AS (
    SELECT
        provider_npi, hcpcs_code, claim_year,
        sum(total_services)::BIGINT AS total_services,
        sum(avg_medicare_payment) * 100 / (count(*) * 100) AS payment
    FROM stg_claims_partb
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER peers AS peer_count,
    avg(payment) OVER peers AS peer_avg_payment,
    stddev_samp(payment) OVER peers AS peer_stddev_payment,
    (payment - peer_avg_payment) / peer_stddev_payment AS z_score,
    total_services * (payment - peer_avg_payment) AS excess_payment
FROM entries
WINDOW peers AS (PARTITION BY hcpcs_code, claim_year)
QUALIFY count(DISTINCT payment) OVER peers > 1 AND round(abs(z_score), 10) > 2
