WITH requests AS (
    SELECT
        *,
        request_id = min(request_id) OVER page AS stands_for_page,
        count(*) FILTER (http_status = 200) OVER page > 0 AS answered,
        count(*) FILTER (coalesce(http_status, 429) = 429) OVER page > 0 AS hindered,
        max(attempt) OVER page AS attempts
    FROM api_pages
    WINDOW page AS (PARTITION BY pull_id, page_offset)
)
SELECT
    dataset, run_date,
    count(request_id) AS request_count,
    count(request_id) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
    count(*) FILTER (stands_for_page) AS wanted_pages,
    count(*) FILTER (stands_for_page AND answered AND hindered) AS recovered_pages,
    count(*) FILTER (stands_for_page AND NOT answered AND attempts >= 5) AS exhausted_pages
FROM api_pulls
LEFT JOIN requests USING (pull_id)
GROUP BY ALL
