WITH a_year_later AS (
    SELECT provider_npi, claim_year + 1 AS claim_year, total_services AS old_services, avg_payment AS old_payment
    FROM provider_stats
)
SELECT
    provider_npi,
    claim_year,
    total_services AS curr_total_services,
    old_services AS prev_total_services,
    total_services / old_services - 1 AS yoy_service_growth,
    avg_payment / nullif(old_payment, 0) - 1 AS yoy_payment_growth
FROM provider_stats
LEFT JOIN a_year_later USING (provider_npi, claim_year)
