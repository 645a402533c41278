WITH loaded AS (
    SELECT dataset, run_date, count(*) AS records FROM landed_identities GROUP BY ALL
),
staged AS (
    SELECT 'part_a' AS dataset, run_date, count(rndrng_prvdr_ccn || drg_cd) AS kept
    FROM landed_records_parta GROUP BY ALL
    UNION ALL
    SELECT 'part_b', run_date, count(*) FROM landed_claims_partb GROUP BY ALL
)
SELECT
    dataset, run_date,
    CASE WHEN max(records) > 0 THEN 'loaded' WHEN bool_and(outcome = 'empty') THEN 'empty' ELSE 'refused' END AS status,
    coalesce(max(records), 0) AS rows_loaded,
    coalesce(max(kept), 0) AS rows_staged
FROM pull_outcomes
ANTI JOIN raw_identities USING (dataset, run_date)
LEFT JOIN loaded USING (dataset, run_date)
LEFT JOIN staged USING (dataset, run_date)
WHERE dataset IN ('part_a', 'part_b')
GROUP BY ALL
