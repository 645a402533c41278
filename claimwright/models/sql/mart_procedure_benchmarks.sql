WITH listed AS (
    SELECT * FROM dated_claims_partb JOIN state_codes ON provider_state = state_code
),
placed AS (
    SELECT *, 'national' AS geo_level, 'ALL' AS geo_name FROM dated_claims_partb
    UNION ALL BY NAME
    SELECT *, 'region' AS geo_level, region_name AS geo_name FROM listed
    UNION ALL BY NAME
    SELECT *, 'state' AS geo_level, state_code AS geo_name FROM listed
),
areas AS (
    SELECT
        hcpcs_code, claim_year, geo_level, geo_name,
        count(DISTINCT provider_npi) AS provider_count,
        sum(total_services)::BIGINT AS total_services,
        sum(paid) / sum(total_services) AS avg_payment,
        median(avg_medicare_payment::DOUBLE) AS median_payment,
        stddev_samp(avg_medicare_payment) AS stddev_payment
    FROM placed
    GROUP BY ALL
)
SELECT area.*, area.avg_payment / nullif(nation.avg_payment, 0) AS ratio_to_national
FROM areas AS area
JOIN areas AS nation USING (hcpcs_code, claim_year)
WHERE nation.geo_level = 'national'
