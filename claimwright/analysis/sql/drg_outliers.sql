WITH entries AS (
    SELECT
        provider_ccn, drg_code, claim_year,
        sum(total_discharges)::BIGINT AS total_discharges,
        sum(avg_medicare_payment) * 100 / (count(*) * 100) AS payment
    FROM paid_stays
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER peers AS peer_count,
    avg(payment) OVER peers AS peer_avg_payment,
    stddev_samp(payment) OVER peers AS peer_stddev_payment,
    (payment - peer_avg_payment) / peer_stddev_payment AS z_score,
    total_discharges * (payment - peer_avg_payment) AS excess_payment
FROM entries
WINDOW peers AS (PARTITION BY drg_code, claim_year)
QUALIFY count(DISTINCT payment) OVER peers > 1 AND round(abs(z_score), 10) > 2
