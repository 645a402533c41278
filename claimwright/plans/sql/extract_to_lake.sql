WITH landed AS (
    SELECT dataset, run_date, count(*) AS records, count(DISTINCT provider_id) AS providers
    FROM landed_identities
    GROUP BY ALL
)
SELECT
    dataset, run_date,
    year(run_date)::INTEGER AS lake_year,
    count(*) AS pull_count,
    count(*) FILTER (status = 'accepted') AS accepted_pulls,
    count(*) FILTER (status = 'accepted' AND outcome = 'capped') AS capped_pulls,
    coalesce(max(records), 0) AS record_count,
    coalesce(max(providers), 0) AS provider_count
FROM pull_outcomes
LEFT JOIN validate_pull_schemas USING (pull_id, dataset)
LEFT JOIN landed USING (dataset, run_date)
GROUP BY ALL
