WITH counts (model_name, row_count) AS (
    SELECT 'stg_claims_parta', count(*) FROM stg_claims_parta
    UNION ALL
    SELECT 'stg_claims_partb', count(*) FROM stg_claims_partb
)
SELECT *, 800000::BIGINT AS threshold, greatest(threshold - row_count, 0) AS shortfall, shortfall = 0 AS passed
FROM counts
