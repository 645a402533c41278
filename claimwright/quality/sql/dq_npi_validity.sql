WITH providers AS (
    SELECT provider_npi, count(*) AS row_count, min(claim_year) AS first_year, max(claim_year) AS last_year
    FROM stg_claims_partb
    GROUP BY ALL
),
weighted AS (
    SELECT *, list_transform(
        string_split('80840' || provider_npi, ''), lambda digit, place: try_cast(digit AS INTEGER) * (2 - place % 2)
    ) AS terms
    FROM providers
)
SELECT
    provider_npi,
    CASE
        WHEN NOT regexp_full_match(provider_npi, '[0-9]{10}') THEN 'format'
        WHEN list_sum(list_transform(terms, lambda term: term // 10 + term % 10)) % 10 <> 0 THEN 'check_digit'
    END AS reason,
    row_count, first_year, last_year
FROM weighted
WHERE reason IS NOT NULL
