SELECT
    provider_stats.* EXCLUDE (avg_submitted_charge),
    specialty_avg_payment,
    specialty_median_payment,
    (avg_payment - specialty_avg_payment) / nullif(specialty_stddev_payment, 0) AS payment_z_score,
    yoy_service_growth,
    yoy_payment_growth,
    (round(abs(payment_z_score), 10) > 2) IS TRUE AS is_high_cost_outlier
FROM provider_stats
JOIN provider_yoy USING (provider_npi, claim_year)
LEFT JOIN specialty_benchmarks USING (provider_specialty, claim_year)
