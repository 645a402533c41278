WITH covered AS (
    SELECT
        *,
        100 * sum(total_discharges) OVER (PARTITION BY drg_code, claim_year ORDER BY avg_medicare_payment)
            // sum(total_discharges) OVER (PARTITION BY drg_code, claim_year) AS percent_so_far
    FROM paid_stays
)
SELECT
    drg_code, claim_year,
    count(DISTINCT provider_ccn) AS hospital_count,
    sum(total_discharges)::BIGINT AS total_discharges,
    sum(paid) / sum(total_discharges) AS avg_payment,
    min(avg_medicare_payment) FILTER (percent_so_far >= 10) AS p10_payment,
    min(avg_medicare_payment) FILTER (percent_so_far >= 50) AS median_payment,
    min(avg_medicare_payment) FILTER (percent_so_far >= 90) AS p90_payment
FROM covered
GROUP BY ALL
