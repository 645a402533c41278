WITH priced AS (
    SELECT *, sum(paid) OVER drg_year / sum(total_discharges) OVER drg_year AS national_price
    FROM paid_stays
    WINDOW drg_year AS (PARTITION BY drg_code, claim_year)
)
SELECT
    provider_ccn, claim_year,
    sum(total_discharges)::BIGINT AS total_discharges,
    sum(paid) AS actual_payment,
    sum(total_discharges * national_price) AS expected_payment,
    actual_payment / nullif(expected_payment, 0) AS cost_index
FROM priced
GROUP BY provider_ccn, claim_year
