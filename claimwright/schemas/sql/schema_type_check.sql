WITH checked AS (
    SELECT
        dataset, run_date, column_name, valid_from, value_type,
        coalesce(record[column_name], CASE WHEN column_name = 'year' THEN strftime(run_date, '%Y') END) AS text,
        CASE value_type
            WHEN 'integer' THEN regexp_full_match(trim(text, ' '), '[+-]?[0-9]+')
            ELSE regexp_full_match(trim(text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        END AS fits
    FROM landed_values AS landed
    JOIN column_specs USING (dataset)
    JOIN dataset_columns USING (dataset)
    WHERE value_type IN ('integer', 'decimal')
        AND list_contains(required || expected || staged, column_name)
        AND valid_from = (
            SELECT max(spec.valid_from) FROM column_specs AS spec
            WHERE spec.dataset = landed.dataset AND spec.valid_from <= landed.run_date
        )
)
SELECT
    dataset, run_date, column_name, valid_from, value_type,
    count(text) AS value_count,
    count(*) FILTER (NOT fits) AS bad_count,
    min(text) FILTER (NOT fits) AS bad_example
FROM checked
GROUP BY ALL
