-- Each snapshot's names as a sorted lower-case set.
SELECT
    file_name, dataset, captured_at,
    list_sort(list_distinct(list_transform(coalesce(column_names, []), lambda name: lower(name)))) AS saved
FROM schema_snapshots
