WITH judged AS (
    SELECT
        *,
        hcpcs_code IS NULL OR claim_year IS NULL OR geo_level IS NULL OR geo_name IS NULL AS has_null,
        count(*) OVER (PARTITION BY hcpcs_code, claim_year, geo_level, geo_name) AS copies,
        CASE geo_level
            WHEN 'national' THEN geo_name = 'ALL'
            WHEN 'region' THEN geo_name IN (SELECT region_name FROM state_codes)
            WHEN 'state' THEN geo_name IN (SELECT state_code FROM state_codes)
            ELSE geo_level IS NULL OR geo_name IS NULL
        END AS accepted
    FROM mart_procedure_benchmarks
)
SELECT
    claim_year, geo_level,
    count(*) AS row_count,
    count(*) FILTER (has_null) AS null_keys,
    count(DISTINCT (hcpcs_code, geo_name)) FILTER (NOT has_null) AS key_count,
    count(DISTINCT (hcpcs_code, geo_name)) FILTER (copies > 1 AND NOT has_null) AS repeated_keys,
    count(*) FILTER (NOT accepted) AS bad_areas,
    count(*) FILTER (hcpcs_code = '') AS empty_codes,
    null_keys + repeated_keys + bad_areas = 0 AS passed
FROM judged
GROUP BY claim_year, geo_level
