WITH per_model AS (
    SELECT 'stg_claims_parta' AS model_name, count(*) AS row_count, {
        data_type: lower(typeof(min(COLUMNS(*)))),
        filled: count(COLUMNS(*)),
        empty: count(nullif(COLUMNS(*)::VARCHAR = '', false)),
        different: count(DISTINCT COLUMNS(*))
    } AS '\0'
    FROM stg_claims_parta
    UNION ALL BY NAME
    SELECT 'stg_claims_partb' AS model_name, count(*) AS row_count, {
        data_type: lower(typeof(min(COLUMNS(*)))),
        filled: count(COLUMNS(*)),
        empty: count(nullif(COLUMNS(*)::VARCHAR = '', false)),
        different: count(DISTINCT COLUMNS(*))
    } AS '\0'
    FROM stg_claims_partb
)
SELECT
    model_name, column_name,
    replace(replace(figures.data_type, 'varchar', 'string'), 'integer', 'int') AS data_type,
    row_count,
    row_count - figures.filled AS null_count,
    figures.empty AS empty_count,
    figures.different AS distinct_count,
    null_count / nullif(row_count, 0) AS null_share
FROM (UNPIVOT per_model ON COLUMNS(* EXCLUDE (model_name, row_count)) INTO NAME column_name VALUE figures)
