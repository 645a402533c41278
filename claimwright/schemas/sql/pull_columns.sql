-- The lower-case columns of each pull that has records.
SELECT pull_id, dataset, run_date, list_sort(list_distinct(list(column_name))) AS names
FROM pull_outcomes
JOIN page_walk USING (pull_id)
JOIN page_members USING (pull_id, page_offset)
WHERE outcome IN ('complete', 'capped')
GROUP BY ALL
