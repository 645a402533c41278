WITH unmatched AS (
    SELECT * EXCLUDE (year) FROM landed_identities
    EXCEPT ALL
    SELECT * EXCLUDE (year) FROM raw_identities
),
runs AS (
    SELECT
        dataset, run_date,
        count(*) AS landed_rows,
        (SELECT count(*) FROM raw_identities AS r WHERE (r.dataset, r.run_date) = (l.dataset, l.run_date)) AS raw_rows,
        (SELECT count(*) FROM unmatched AS u WHERE (u.dataset, u.run_date) = (l.dataset, l.run_date)) AS missing_rows
    FROM landed_identities AS l
    GROUP BY dataset, run_date
)
SELECT
    dataset, run_date, landed_rows, raw_rows,
    landed_rows - missing_rows AS matched_rows,
    missing_rows,
    raw_rows - matched_rows AS surplus_rows,
    missing_rows = 0 AND surplus_rows = 0 AS balanced
FROM runs
