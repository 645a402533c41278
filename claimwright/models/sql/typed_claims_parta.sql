-- Every raw inpatient row, with its numbers read and whether staging keeps it.
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^(tot_.*|year)$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(round(try_cast(COLUMNS('^(tot_.*|year)$') AS DECIMAL(38, 20))) AS INTEGER)
    END AS '\1_number',
    CASE WHEN regexp_full_match(COLUMNS('^(avg_.*)$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(round(try_cast(COLUMNS('^(avg_.*)$') AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
    END AS '\1_number',
    rndrng_prvdr_ccn IS NOT NULL AND drg_cd IS NOT NULL AS kept
FROM claims_part_a
