WITH first_uses AS (
    SELECT pull_id, spelling, min((page_offset, record_place, key_place)) AS place
    FROM page_members
    SEMI JOIN page_walk USING (pull_id, page_offset)
    WHERE pull_id IN (SELECT pull_id FROM validate_pull_schemas WHERE status = 'accepted')
    GROUP BY ALL
),
candidates AS (
    SELECT
        dataset || '_schema_' || strftime(started_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.json' AS file_name,
        dataset,
        date_trunc('second', started_at) AS captured_at,
        list(spelling ORDER BY place) AS column_names,
        started_at,
        pull_id
    FROM first_uses
    JOIN api_pulls USING (pull_id)
    GROUP BY dataset, started_at, pull_id
    UNION ALL BY NAME
    SELECT * FROM schema_snapshots
)
SELECT
    file_name, dataset, captured_at,
    coalesce(list_string_agg(column_names), '') AS column_names,
    file_name = max(file_name) OVER (PARTITION BY dataset) AS is_latest
FROM candidates
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC NULLS LAST, pull_id DESC) = 1
