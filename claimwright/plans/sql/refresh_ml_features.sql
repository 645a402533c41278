SELECT
    *,
    claim_year IN (
        SELECT unnest([claim_year, claim_year + 1]) FROM dated_claims_partb
        WHERE loaded_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
    ) AS refreshed
FROM mart_ml_features
