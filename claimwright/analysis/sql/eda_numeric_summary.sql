WITH lists AS (
    SELECT coalesce(list(COLUMNS('^(total|avg)_.*')::DOUBLE), []) AS '\0' FROM stg_claims_partb
)
SELECT
    column_name,
    list_count(numbers) AS value_count,
    list_avg(numbers) AS mean_value,
    list_stddev_samp(numbers) AS stddev_value,
    list_min(numbers) AS min_value,
    list_aggregate(numbers, 'quantile_cont', 0.25) AS p25,
    list_aggregate(numbers, 'quantile_cont', 0.5) AS p50,
    list_aggregate(numbers, 'quantile_cont', 0.75) AS p75,
    list_max(numbers) AS max_value
FROM (UNPIVOT lists ON COLUMNS(*) INTO NAME column_name VALUE numbers)
