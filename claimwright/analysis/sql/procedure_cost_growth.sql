WITH paired AS (
    SELECT
        now.hcpcs_code, now.claim_year, now.total_services, was.total_services AS prev_services,
        now.total_payment, was.total_payment AS prev_payment,
        (now.total_services - was.total_services) * (was.total_payment * 100)::HUGEINT AS scaled_cents
    FROM int_procedure_rollup AS now
    JOIN int_procedure_rollup AS was ON was.hcpcs_code = now.hcpcs_code AND was.claim_year = now.claim_year - 1
)
SELECT
    * EXCLUDE (scaled_cents),
    total_payment - prev_payment AS payment_change,
    (sign(scaled_cents) * ((2 * abs(scaled_cents) + prev_services) // (2 * prev_services)))::DECIMAL(36, 0) * 0.01
        AS volume_effect,
    payment_change - volume_effect AS price_effect,
    payment_change / nullif(prev_payment, 0) AS payment_growth
FROM paired
