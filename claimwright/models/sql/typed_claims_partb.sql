-- Every raw physician row, with its numbers read and the reasons why staging drops it, if any.
WITH numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(COLUMNS('^(tot_.*|year)$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(COLUMNS('^(tot_.*|year)$') AS DECIMAL(38, 20))) AS INTEGER)
        END AS '\1_number',
        CASE WHEN regexp_full_match(COLUMNS('^(avg_.*)$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(COLUMNS('^(avg_.*)$') AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
        END AS '\1_number'
    FROM claims_part_b
)
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN rndrng_npi IS NULL THEN 'npi' END,
        CASE WHEN hcpcs_cd IS NULL THEN 'hcpcs' END,
        CASE WHEN coalesce(tot_srvcs_number, 0) <= 0 THEN 'services' END,
        CASE WHEN coalesce(avg_mdcr_pymt_amt_number, -1) < 0 THEN 'payment' END,
        CASE WHEN coalesce(year_number, 0) NOT BETWEEN 2013 AND year(current_date) THEN 'year' END
    ) AS reasons,
    reasons = '' AS kept
FROM numbers
