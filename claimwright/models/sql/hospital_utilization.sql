WITH hospitals AS (
    SELECT
        provider_ccn, claim_year,
        min(provider_state) AS provider_state,
        count(DISTINCT drg_code) AS drg_count,
        sum(total_discharges)::BIGINT AS total_discharges,
        sum(paid) AS total_payment,
        sum(paid) / sum(total_discharges) AS payment_per_discharge,
        sum(total_discharges * avg_covered_charge::DECIMAL(28, 2)) FILTER (avg_total_payment IS NOT NULL) / nullif(
            greatest(
                sum(total_discharges * avg_total_payment::DECIMAL(28, 2)) FILTER (avg_covered_charge IS NOT NULL), 0
            ),
            0
        ) AS markup_ratio
    FROM paid_stays
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY provider_state, claim_year ORDER BY total_payment DESC))::INTEGER AS rank_in_state
FROM hospitals
