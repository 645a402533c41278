WITH binned AS (
    SELECT
        claim_type,
        volume * avg_payment::DECIMAL(28, 2) AS total,
        floor(4 * log10(CASE WHEN total > 0 THEN total END))::INTEGER AS bin_number
    FROM int_claims_joined
)
SELECT
    claim_type, bin_number,
    pow(10, bin_number / 4) AS lower_bound,
    pow(10, (bin_number + 1) / 4) AS upper_bound,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY claim_type) AS row_share,
    sum(total) AS total_payment
FROM binned
GROUP BY claim_type, bin_number
