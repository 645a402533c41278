WITH compared AS (
    SELECT max(run_date) AS later, list_sort(list(DISTINCT run_date))[-2] AS earlier
    FROM landed_records_partb
    GROUP BY year(run_date)
    HAVING earlier IS NOT NULL
),
claims AS (
    SELECT * FROM landed_claims_partb
    JOIN compared ON run_date IN (earlier, later)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, provider_npi, hcpcs_code, claim_year
        ORDER BY total_services DESC, avg_medicare_payment DESC
    ) = 1
)
SELECT
    later AS run_date, provider_npi, hcpcs_code, claim_year, earlier AS previous_run_date,
    CASE WHEN was.run_date IS NULL THEN 'added' WHEN now.run_date IS NULL THEN 'removed' ELSE 'restated' END
        AS change_type,
    was.total_services AS old_services,
    now.total_services AS new_services,
    was.avg_medicare_payment AS old_payment,
    now.avg_medicare_payment AS new_payment
FROM (SELECT * FROM claims WHERE run_date = earlier) AS was
FULL JOIN (SELECT * FROM claims WHERE run_date = later) AS now
    USING (earlier, later, provider_npi, hcpcs_code, claim_year)
WHERE (old_services, old_payment) IS DISTINCT FROM (new_services, new_payment)
