WITH found (test_name, failures) AS (
    SELECT 'dq_not_null', sum(null_count)::BIGINT FROM dq_not_null
    UNION ALL
    SELECT 'dq_claim_ids', count(*) FROM dq_claim_ids
    UNION ALL
    SELECT 'dq_unique', count(*) FROM dq_unique
    UNION ALL
    SELECT 'dq_accepted_values', count(*) FROM dq_accepted_values
    UNION ALL
    SELECT 'dq_row_count', count(*) FROM dq_row_count WHERE NOT passed
    UNION ALL
    SELECT 'dq_npi_validity', count(*) FROM dq_npi_validity
    UNION ALL
    SELECT 'dq_payment_range', count(*) FROM dq_payment_range
)
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS suite_passed FROM found
