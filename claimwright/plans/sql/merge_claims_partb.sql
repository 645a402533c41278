WITH target AS (
    SELECT provider_npi, hcpcs_code, claim_year,
        max({run_date: run_date, services: total_services, payment: avg_medicare_payment}) AS held
    FROM dated_claims_partb
    GROUP BY ALL
),
updates AS (
    SELECT provider_npi, hcpcs_code, claim_year,
        max({run_date: run_date, services: total_services, payment: avg_medicare_payment}) AS offered
    FROM landed_claims_partb
    GROUP BY ALL
),
merged AS (
    SELECT *, CASE WHEN held IS NULL OR offered.run_date > held.run_date THEN offered ELSE held END AS winner
    FROM target
    FULL JOIN updates USING (provider_npi, hcpcs_code, claim_year)
)
SELECT
    provider_npi, hcpcs_code, claim_year,
    winner.services AS total_services,
    winner.payment AS avg_medicare_payment,
    winner.run_date,
    CASE
        WHEN held IS NULL THEN 'inserted'
        WHEN winner = held THEN 'kept'
        WHEN winner.services = held.services AND winner.payment = held.payment THEN 'confirmed'
        ELSE 'updated'
    END AS action
FROM merged
