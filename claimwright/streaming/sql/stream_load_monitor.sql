WITH arrivals AS (
    SELECT 'part_a' AS dataset, run_date, loaded_at, kept FROM typed_claims_parta
    UNION ALL
    SELECT 'part_b', run_date, loaded_at, kept FROM typed_claims_partb
),
dated AS (
    SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date FROM arrivals
)
SELECT
    dataset, load_date,
    count(*) AS row_count,
    count(*) FILTER (NOT kept) AS rejected_rows,
    rejected_rows / row_count AS rejected_share,
    count(*) FILTER (load_date > run_date) AS late_rows,
    max(load_date - run_date)::INTEGER AS max_delay_days,
    max(loaded_at) AS last_loaded_at
FROM dated
GROUP BY dataset, load_date
