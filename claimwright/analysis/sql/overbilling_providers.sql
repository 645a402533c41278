WITH marked_up AS (
    SELECT
        provider_npi, claim_year, total_services,
        avg_submitted_charge / avg_medicare_allowed_amount AS markup,
        markup / median(markup) OVER (PARTITION BY hcpcs_code, claim_year) AS relative_markup,
        round(relative_markup, 6) > 2 AS flagged
    FROM stg_claims_partb
    WHERE avg_submitted_charge > 0 AND avg_medicare_allowed_amount > 0
)
SELECT
    provider_npi, claim_year,
    count(*) AS row_count,
    count(*) FILTER (flagged) AS flagged_rows,
    sum(total_services) FILTER (flagged) / sum(total_services) AS flagged_service_share,
    max(relative_markup) AS max_relative_markup
FROM marked_up
GROUP BY ALL
HAVING bool_or(flagged)
