WITH matched AS (
    SELECT
        pull_columns.*,
        (
            SELECT max(file_name) FROM schema_snapshots
            WHERE schema_snapshots.dataset = api_pulls.dataset AND captured_at <= started_at
        ) AS file_name
    FROM pull_columns
    JOIN api_pulls USING (pull_id)
)
SELECT
    pull_id, matched.dataset, file_name AS snapshot_file,
    coalesce(list_string_agg(list_filter(names, lambda name: NOT list_contains(saved, name))), '') AS added,
    coalesce(list_string_agg(list_filter(saved, lambda name: NOT list_contains(names, name))), '') AS removed,
    CASE WHEN file_name IS NULL THEN 'No prior snapshot found' END AS note
FROM matched
LEFT JOIN snapshot_names USING (file_name)
