SELECT
    pull_id, dataset,
    CASE
        WHEN required IS NULL THEN 'unknown_dataset'
        WHEN list_has_all(names, required) THEN 'accepted'
        ELSE 'missing_columns'
    END AS status,
    CASE WHEN required IS NOT NULL
        THEN coalesce(array_to_string(list_sort(list_filter(required, lambda name: name NOT IN names)), ','), '')
    END AS missing_columns,
    CASE WHEN required IS NOT NULL
        THEN coalesce(array_to_string(list_filter(names, lambda name: name NOT IN required), ','), '')
    END AS unexpected_columns
FROM pull_columns
LEFT JOIN dataset_columns USING (dataset)
