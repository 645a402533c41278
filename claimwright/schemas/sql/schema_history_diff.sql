WITH paired AS (
    SELECT *, lag(file_name) OVER history AS previous_file, lag(saved) OVER history AS saved_before
    FROM snapshot_names
    WINDOW history AS (PARTITION BY dataset ORDER BY file_name)
),
names AS (
    SELECT *, unnest(list_distinct(saved || saved_before)) AS column_name FROM paired WHERE previous_file IS NOT NULL
)
SELECT
    file_name, column_name, dataset, captured_at, previous_file,
    CASE WHEN list_contains(saved, column_name) THEN 'added' ELSE 'removed' END AS change_type
FROM names
WHERE list_contains(saved, column_name) <> list_contains(saved_before, column_name)
