WITH loaded AS (
    SELECT *, false AS is_new FROM raw_identities
    UNION ALL
    SELECT *, true FROM landed_identities
)
SELECT
    dataset,
    year(run_date)::INTEGER AS lake_year,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after,
    count(DISTINCT provider_id) AS provider_count
FROM loaded
GROUP BY ALL
