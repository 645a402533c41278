SELECT
    claim_type, provider_id, service_code, claim_year, avg_payment, avg_allowed_amount,
    CASE
        WHEN avg_payment < 0 THEN 'below_range'
        WHEN avg_payment > 1000000 THEN 'above_range'
        WHEN avg_payment > avg_allowed_amount THEN 'above_allowed'
    END AS reason
FROM int_claims_joined
WHERE reason IS NOT NULL
