WITH flagged AS (
    SELECT
        provider_npi, claim_year,
        max(abs(payment_z_score)) AS peak,
        claim_year - row_number() OVER (PARTITION BY provider_npi ORDER BY claim_year) AS island
    FROM mart_ml_features
    GROUP BY provider_npi, claim_year
    HAVING bool_or(is_high_cost_outlier)
)
SELECT
    provider_npi,
    min(claim_year) AS first_year,
    max(claim_year) AS last_year,
    count(*)::INTEGER AS year_count,
    max(peak) AS peak_abs_z_score
FROM flagged
GROUP BY provider_npi, island
HAVING count(*) >= 2
