-- Each record of the accepted pulls, as a map from lower-case key to text.
WITH last_values AS (
    SELECT pull_id, page_offset, record_place, coalesce(column_name, '') AS name, last(text ORDER BY key_place) AS text
    FROM page_members
    SEMI JOIN page_walk USING (pull_id, page_offset)
    WHERE pull_id IN (SELECT pull_id FROM validate_pull_schemas WHERE status = 'accepted')
    GROUP BY ALL
)
SELECT
    pull_id,
    row_number() OVER (PARTITION BY pull_id ORDER BY page_offset, record_place) - 1 AS record_number,
    run_date, dataset, started_at,
    map_from_entries(list((name, text))) AS record
FROM last_values
JOIN api_pulls USING (pull_id)
GROUP BY pull_id, page_offset, record_place, run_date, dataset, started_at
