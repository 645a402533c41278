SELECT
    (row_number() OVER (ORDER BY total_payment DESC, hcpcs_code))::INTEGER AS place,
    *,
    total_payment / nullif(sum(total_payment) OVER (), 0) AS payment_share
FROM procedure_totals
QUALIFY place <= 20
