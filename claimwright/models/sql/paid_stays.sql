-- The staged inpatient claims that are plausible enough for the marts.
SELECT *, total_discharges * avg_medicare_payment::DECIMAL(28, 2) AS paid
FROM stg_claims_parta
WHERE total_discharges > 0 AND avg_medicare_payment >= 0 AND claim_year IS NOT NULL
