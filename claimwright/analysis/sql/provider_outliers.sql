SELECT
    *,
    avg(avg_payment_per_claim) OVER peers AS mean_payment,
    (avg_payment_per_claim - mean_payment) / stddev_samp(avg_payment_per_claim) OVER peers AS z_score
FROM mart_provider_utilization
WHERE specialty IS NOT NULL
WINDOW peers AS (PARTITION BY specialty)
QUALIFY count(DISTINCT avg_payment_per_claim) OVER peers > 1 AND round(abs(z_score), 10) > 2
