SELECT
    provider_npi, provider_name, provider_specialty, provider_state, claim_year, total_services,
    count(*) OVER peers AS peer_count,
    avg(total_services) OVER peers AS peer_avg_services,
    stddev_samp(total_services) OVER peers AS peer_stddev_services,
    (total_services - peer_avg_services) / peer_stddev_services AS z_score,
    CASE WHEN z_score > 0 THEN 'high' ELSE 'low' END AS direction
FROM provider_stats
WHERE provider_specialty IS NOT NULL
WINDOW peers AS (PARTITION BY provider_specialty, claim_year)
QUALIFY count(DISTINCT total_services) OVER peers > 1 AND round(abs(z_score), 10) > 2
