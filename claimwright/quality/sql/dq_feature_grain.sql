WITH years AS (
    SELECT
        provider_npi, claim_year,
        count(*) AS stats_rows,
        count(DISTINCT [provider_name]) AS name_count,
        count(DISTINCT [provider_specialty]) AS specialty_count,
        count(DISTINCT [provider_state]) AS state_count
    FROM provider_stats
    GROUP BY ALL
),
built AS (
    SELECT provider_npi, claim_year, count(*) AS feature_rows FROM mart_ml_features GROUP BY ALL
)
SELECT
    now.provider_npi, now.claim_year,
    now.stats_rows AS current_rows,
    coalesce(was.stats_rows, 0) AS previous_rows,
    feature_rows,
    now.name_count, now.specialty_count, now.state_count
FROM years AS now
JOIN built USING (provider_npi, claim_year)
LEFT JOIN years AS was ON was.provider_npi = now.provider_npi AND was.claim_year = now.claim_year - 1
WHERE feature_rows > 1
