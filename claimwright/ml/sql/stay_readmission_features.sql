WITH stays AS (
    SELECT
        stay_id, patient_id, trim(provider_ccn, ' ') AS provider_ccn, trim(attending_npi, ' ') AS attending_npi,
        trim(drg_code, ' ') AS drg_code, admitted_on, discharged_on, age
    FROM patient_stays
    WHERE patient_id IS NOT NULL AND admitted_on <= discharged_on
    QUALIFY row_number() OVER (PARTITION BY patient_id, admitted_on, discharged_on ORDER BY stay_id) = 1
), physicians AS (
    SELECT provider_npi, claim_year, sum(total_services)::BIGINT AS services, bool_or(is_high_cost_outlier) AS outlier
    FROM provider_year_features
    GROUP BY ALL
)
SELECT
    stay.*,
    (stay.discharged_on - stay.admitted_on)::INTEGER AS stay_days,
    (
        SELECT count(*) FROM stays AS other
        WHERE other.patient_id = stay.patient_id AND stay.admitted_on - other.discharged_on BETWEEN 1 AND 365
    ) AS prior_stays,
    hospital.total_discharges AS hospital_discharges,
    hospital.payment_per_discharge AS hospital_payment,
    physicians.services AS physician_services,
    physicians.outlier AS physician_outlier,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM stays AS other
            WHERE other.patient_id = stay.patient_id AND other.admitted_on - stay.discharged_on BETWEEN 1 AND 30
        ) THEN true
        WHEN stay.discharged_on + 30 <= (SELECT max(admitted_on) FROM stays) THEN false
    END AS readmitted
FROM stays AS stay
LEFT JOIN hospital_utilization AS hospital
    ON hospital.provider_ccn = stay.provider_ccn AND hospital.claim_year = year(stay.admitted_on) - 1
LEFT JOIN physicians
    ON physicians.provider_npi = stay.attending_npi AND physicians.claim_year = year(stay.admitted_on) - 1
