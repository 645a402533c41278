WITH offered AS (
    SELECT *, false AS is_new FROM raw_identities
    UNION ALL
    SELECT *, true FROM landed_identities
),
judged AS (
    SELECT
        *,
        max(run_date) FILTER (is_new) OVER (PARTITION BY dataset, year(run_date)) AS source_run_date,
        source_run_date IS NULL OR (is_new AND run_date = source_run_date) AS stays
    FROM offered
)
SELECT
    dataset,
    year(run_date)::INTEGER AS lake_year,
    source_run_date,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(DISTINCT provider_id) FILTER (stays) AS provider_count
FROM judged
GROUP BY ALL
