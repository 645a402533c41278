-- Each page's earliest answer with status 200; its records are null if the body is unreadable.
WITH earliest AS (
    SELECT
        pull_id, page_offset, request_id,
        count(*) OVER (PARTITION BY pull_id, page_offset) AS answers,
        CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM api_pages
    WHERE http_status = 200
    QUALIFY request_id = min(request_id) OVER (PARTITION BY pull_id, page_offset)
)
SELECT
    * EXCLUDE (document),
    CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]')
    END AS records
FROM earliest
