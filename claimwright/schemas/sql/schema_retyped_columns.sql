WITH seen AS (
    SELECT DISTINCT
        dataset, column_name, run_date,
        CASE
            WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(json_type)
            ELSE 'number'
        END AS type_name
    FROM page_members
    JOIN api_pulls USING (pull_id)
    SEMI JOIN page_walk USING (pull_id, page_offset)
    WHERE json_type <> 'NULL' AND pull_id IN (SELECT pull_id FROM validate_pull_schemas WHERE status = 'accepted')
),
runs AS (
    SELECT dataset, column_name, run_date, string_agg(type_name, ',' ORDER BY type_name) AS new_types
    FROM seen
    GROUP BY ALL
)
SELECT
    dataset, column_name, run_date,
    lag(run_date) OVER history AS previous_run_date,
    lag(new_types) OVER history AS old_types,
    new_types
FROM runs
WINDOW history AS (PARTITION BY dataset, column_name ORDER BY run_date)
QUALIFY old_types <> new_types
