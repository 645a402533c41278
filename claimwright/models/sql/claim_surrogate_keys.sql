SELECT
    claim_type, provider_id, service_code, claim_year,
    sha256(array_to_string(
        list_transform(
            [claim_type, provider_id, service_code, claim_year::VARCHAR],
            lambda part: coalesce(length(part) || ':' || part, '-')
        ),
        ''
    )) AS claim_key,
    count(*) AS row_count
FROM int_claims_joined
GROUP BY claim_type, provider_id, service_code, claim_year
