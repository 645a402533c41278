-- Every key and value of every readable page, with its place; a record without keys keeps one row.
WITH records AS (
    SELECT pull_id, page_offset, request_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_place
    FROM answered_pages
)
SELECT
    pull_id, page_offset, request_id, record_place,
    member.id AS key_place,
    member.key AS spelling,
    lower(member.key) AS column_name,
    member.type AS json_type,
    member.value ->> '$' AS text
FROM records
LEFT JOIN LATERAL json_each(record) AS member ON true
