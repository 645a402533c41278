SELECT
    (row_number() OVER (ORDER BY total_services DESC, hcpcs_code))::INTEGER AS place,
    *,
    total_services / sum(total_services) OVER () AS service_share
FROM procedure_totals
QUALIFY place <= 20
