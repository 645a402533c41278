WITH lists AS (
    SELECT coalesce(list(COLUMNS(lambda name: name NOT SIMILAR TO 'provider_.*|claim_year|is_.*')::DOUBLE), []) AS '\0'
    FROM mart_ml_features
),
features AS (
    UNPIVOT lists ON COLUMNS(*) INTO NAME feature VALUE numbers
),
points AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, unnest(a.numbers || [NULL]) AS x, unnest(b.numbers) AS y
    FROM features AS a, features AS b
)
SELECT
    feature_a, feature_b,
    count(x + y) AS pair_count,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x) THEN corr(x, y) END AS correlation
FROM points
GROUP BY ALL
