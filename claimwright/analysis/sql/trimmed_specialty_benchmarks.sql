WITH RECURSIVE trims AS (
    SELECT provider_specialty, claim_year, count(*) AS provider_count, -1 AS step, []::DOUBLE[] AS kept,
        list(avg_payment) AS kept_next
    FROM provider_stats
    WHERE provider_specialty IS NOT NULL
    GROUP BY provider_specialty, claim_year
    UNION ALL
    SELECT provider_specialty, claim_year, provider_count, step + 1, kept_next,
        list_filter(kept_next, lambda payment: (round(abs(payment - center) / spread, 10) > 2) IS NOT TRUE)
    FROM (SELECT *, list_avg(kept_next) AS center, nullif(list_stddev_samp(kept_next), 0) AS spread FROM trims)
    WHERE step < 10 AND len(kept_next) <> len(kept)
)
SELECT
    provider_specialty, claim_year, provider_count,
    len(kept) AS kept_count,
    step AS rounds,
    list_avg(kept) AS trimmed_avg_payment,
    list_stddev_samp(kept) AS trimmed_stddev_payment,
    len(kept_next) = len(kept) AS converged
FROM trims
WHERE converged OR step = 10
