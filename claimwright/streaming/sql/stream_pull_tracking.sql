WITH activity AS (
    SELECT pull_id, count(*) AS request_count, max(fetched_at) AS last_fetched_at FROM api_pages GROUP BY ALL
)
SELECT
    pull_id,
    if(pull_id IN (SELECT pull_id FROM page_walk WHERE request_id IS NULL), 'waiting', outcome) AS outcome,
    pages_read, record_count, request_count, last_fetched_at
FROM pull_outcomes
JOIN activity USING (pull_id)
