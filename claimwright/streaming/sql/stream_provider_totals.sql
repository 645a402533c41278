WITH counting AS (
    SELECT * FROM dated_claims_partb
    QUALIFY row_number() OVER (
        PARTITION BY provider_npi, hcpcs_code, claim_year
        ORDER BY run_date DESC, total_services DESC, avg_medicare_payment DESC
    ) = 1
)
SELECT
    provider_npi, claim_year,
    count(*) AS procedure_count,
    sum(total_services)::BIGINT AS total_services,
    sum(paid) AS total_payment,
    max(run_date) AS last_run_date
FROM counting
GROUP BY ALL
