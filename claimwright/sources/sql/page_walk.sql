-- The offsets that reading each pull visits, up to the first one that is missing, unreadable or short.
WITH offsets AS (
    SELECT *, unnest(range(least(max_pages, pages + 1))) * page_size AS page_offset
    FROM (
        SELECT *, (SELECT count(*) FROM answered_pages WHERE answered_pages.pull_id = api_pulls.pull_id) AS pages
        FROM api_pulls
        WHERE page_size > 0
    )
)
SELECT pull_id, page_offset, request_id, records, len(records) < page_size AS is_short
FROM offsets
LEFT JOIN answered_pages USING (pull_id, page_offset)
QUALIFY count(*) FILTER (coalesce(len(records), 0) < page_size) OVER (
    PARTITION BY pull_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) = 0
