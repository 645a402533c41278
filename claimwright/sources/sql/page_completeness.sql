WITH pages AS (
    SELECT *, len(records) AS size, page_offset = max(page_offset) OVER (PARTITION BY pull_id) AS is_last
    FROM answered_pages
)
SELECT
    pull_id,
    count(page_offset) AS page_count,
    len(range(0, coalesce(max(page_offset), -1) + 1, page_size))
        - count(*) FILTER (page_offset >= 0 AND page_offset % page_size = 0) AS missing_pages,
    count(*) FILTER (answers > 1) AS repeated_pages,
    count(page_offset) FILTER (size IS NULL) AS unreadable_pages,
    count(*) FILTER (NOT is_last AND size < page_size) AS short_pages,
    page_count >= max_pages AND count(*) FILTER (is_last AND size >= page_size) > 0 AS hit_cap,
    missing_pages + repeated_pages + unreadable_pages + short_pages = 0
        AND count(*) FILTER (is_last AND size < page_size) > 0 AS passed
FROM api_pulls
LEFT JOIN pages USING (pull_id)
WHERE page_size > 0
GROUP BY pull_id, page_size, max_pages
