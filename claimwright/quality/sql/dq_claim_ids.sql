SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN provider_id IS NULL THEN 'provider_id' END,
        CASE WHEN service_code IS NULL THEN 'service_code' END,
        CASE WHEN year IS NULL THEN 'year' END
    ) AS missing_fields
FROM raw_identities
WHERE missing_fields <> ''
