WITH claims AS (
    SELECT
        provider_npi, hcpcs_code, claim_year,
        count(*) AS copies,
        count(DISTINCT run_date) AS runs,
        count(DISTINCT (total_services, avg_medicare_payment)) AS statements,
        sum(paid) AS all_paid,
        last(paid ORDER BY run_date, total_services, avg_medicare_payment) AS latest_paid
    FROM dated_claims_partb
    GROUP BY ALL
)
SELECT
    claim_year,
    sum(copies)::BIGINT AS row_count,
    count(*) AS claim_count,
    count(*) FILTER (runs > 1) AS reloaded_claims,
    count(*) FILTER (statements > 1) AS restated_claims,
    sum(all_paid) AS stored_payment,
    sum(latest_paid) AS current_payment,
    stored_payment / nullif(current_payment, 0) AS inflation
FROM claims
GROUP BY claim_year
