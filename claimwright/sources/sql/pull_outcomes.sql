SELECT
    pull_id, dataset, run_date,
    CASE
        WHEN count(records) < count(*) THEN 'failed'
        WHEN sum(len(records)) = 0 THEN 'empty'
        WHEN bool_or(is_short) THEN 'complete'
        ELSE 'capped'
    END AS outcome,
    count(records) AS pages_read,
    coalesce(sum(len(records)), 0)::BIGINT AS record_count
FROM api_pulls
LEFT JOIN page_walk USING (pull_id)
GROUP BY ALL
