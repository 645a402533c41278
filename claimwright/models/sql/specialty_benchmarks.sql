WITH specialties AS (
    SELECT provider_specialty, claim_year, list(avg_payment) AS payments FROM provider_stats GROUP BY ALL
)
SELECT
    * EXCLUDE (payments),
    list_avg(payments) AS specialty_avg_payment,
    list_stddev_samp(payments) AS specialty_stddev_payment,
    list_median(payments) AS specialty_median_payment
FROM specialties
