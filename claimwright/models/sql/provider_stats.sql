-- Means are taken between whole cents, so that equal fractions give equal doubles.
WITH sums AS (
    SELECT
        provider_npi, provider_name, provider_specialty, provider_state, claim_year,
        count(*) AS claims,
        list(DISTINCT hcpcs_code) AS codes,
        list(avg_medicare_payment ORDER BY avg_medicare_payment) AS payments,
        sum(total_services)::BIGINT AS services,
        sum(total_beneficiaries)::BIGINT AS beneficiaries,
        sum(paid) AS paid,
        sum(avg_medicare_allowed_amount) * 100 / (count(avg_medicare_allowed_amount) * 100) AS allowed,
        sum(avg_submitted_charge) * 100 / (count(avg_submitted_charge) * 100) AS charged
    FROM dated_claims_partb
    GROUP BY ALL
)
SELECT
    COLUMNS('^provider_|^claim_year'),
    len(codes) AS procedure_diversity,
    services AS total_services,
    beneficiaries AS total_beneficiaries,
    services / claims AS avg_services_per_procedure,
    list_sum(payments) * 100 / (claims * 100) AS avg_payment,
    list_stddev_samp(payments) AS stddev_payment,
    payments[1] AS min_payment,
    payments[-1] AS max_payment,
    allowed AS avg_allowed_amount,
    charged AS avg_submitted_charge,
    charged / nullif(greatest(allowed, 0), 0) AS markup_ratio,
    paid / nullif(greatest(beneficiaries, 0), 0) AS cost_per_beneficiary
FROM sums
