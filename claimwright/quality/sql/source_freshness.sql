WITH last_loads (dataset, last_loaded_at) AS (
    SELECT 'part_a', max(loaded_at) FROM claims_part_a
    UNION ALL
    SELECT 'part_b', max(loaded_at) FROM claims_part_b
)
SELECT
    *,
    (epoch_us(TIMESTAMPTZ '2024-12-31 06:00:00+00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'fresh' ELSE 'stale' END AS status
FROM last_loads
