WITH candidates AS (
    SELECT *, unnest(list_distinct(names || expected || staged)) AS column_name
    FROM pull_columns
    JOIN dataset_columns USING (dataset)
    WHERE list_has_all(names, required)
)
SELECT
    dataset, run_date, column_name,
    CASE
        WHEN column_name NOT IN names AND column_name IN expected THEN 'expected_absent'
        WHEN column_name NOT IN names THEN 'staged_absent'
        WHEN NOT list_contains(required || expected || staged, column_name) THEN 'unknown'
    END AS finding,
    count(*) AS pull_count,
    min(pull_id) AS first_pull_id
FROM candidates
WHERE finding IS NOT NULL
GROUP BY ALL
