WITH raw_rows AS (
    SELECT 'part_a' AS dataset, kept, to_json(typed) AS fields FROM typed_claims_parta AS typed
    UNION ALL
    SELECT 'part_b', kept, to_json(typed) FROM typed_claims_partb AS typed
),
cells AS (
    SELECT dataset, kept, fields, unnest(list_filter(json_keys(fields), lambda name: name LIKE '%_number')) AS parsed
    FROM raw_rows
)
SELECT
    dataset,
    replace(parsed, '_number', '') AS column_name,
    fields ->> replace(parsed, '_number', '') AS raw_value,
    count(*) AS row_count,
    count(*) FILTER (kept) AS staged_rows
FROM cells
WHERE raw_value IS NOT NULL AND (fields ->> parsed) IS NULL
GROUP BY ALL
