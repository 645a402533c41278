WITH counted AS (
    SELECT claim_type, claim_state AS provider_state, claim_year, count(*) AS row_count,
        count(DISTINCT (provider_id, service_code)) AS claim_count
    FROM int_claims_joined
    WHERE claim_year BETWEEN 2013 AND year(current_date)
    GROUP BY ALL
)
SELECT
    was.claim_type, was.provider_state,
    was.claim_year + 1 AS claim_year,
    coalesce(now.row_count, 0) AS row_count,
    was.row_count AS previous_rows,
    coalesce(now.claim_count, 0) AS claim_count,
    was.claim_count AS previous_claims,
    1 - coalesce(now.row_count, 0) / was.row_count AS lost_share,
    1 - coalesce(now.claim_count, 0) / was.claim_count AS lost_claim_share,
    was.claim_count < 10 AS is_small_base
FROM counted AS was
LEFT JOIN counted AS now
    ON now.claim_type = was.claim_type
    AND now.provider_state IS NOT DISTINCT FROM was.provider_state
    AND now.claim_year = was.claim_year + 1
WHERE (2 * coalesce(now.row_count, 0) < was.row_count OR 2 * coalesce(now.claim_count, 0) < was.claim_count)
    AND was.claim_year < (SELECT max(claim_year) FROM counted WHERE counted.claim_type = was.claim_type)
