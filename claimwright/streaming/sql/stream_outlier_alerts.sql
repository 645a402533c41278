WITH benchmarks AS (
    SELECT
        hcpcs_code,
        claim_year + 1 AS claim_year,
        avg(avg_medicare_payment) AS benchmark_avg,
        stddev_samp(avg_medicare_payment) AS benchmark_stddev
    FROM stg_claims_partb
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT avg_medicare_payment) > 1
)
SELECT
    provider_npi, hcpcs_code, claim_year, avg_medicare_payment, loaded_at, benchmark_avg, benchmark_stddev,
    (avg_medicare_payment - benchmark_avg) / benchmark_stddev AS z_score
FROM dated_claims_partb
JOIN benchmarks USING (hcpcs_code, claim_year)
WHERE round(abs(z_score), 10) > 2
