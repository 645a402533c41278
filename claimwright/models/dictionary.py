"""Build the data dictionary table for the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.models.catalog import MODELS
from claimwright.operators.frames import union_all
from claimwright.sources.inputs import Tables

COLUMN_DESCRIPTIONS = {
    "provider_npi": "National Provider Identifier, as sent",
    "provider_name": "last or company name",
    "provider_specialty": "specialty that the claims were billed under",
    "provider_state": "state that the claims were billed from",
    "specialty": "specialty in the provider's newest year",
    "state": "state in the provider's newest year",
    "claim_year": "year of the services",
    "hcpcs_code": "procedure code",
    "geo_level": "national, region or state",
    "geo_name": "ALL, or the region's name, or the state's code",
    "total_claims": "services over all years; each counts as a claim",
    "total_services": "services in the year",
    "total_beneficiaries": "patients in the year, summed over procedures",
    "total_allowed_amount": "sum of services times the allowed amount",
    "provider_count": "distinct providers who billed the procedure",
    "unique_procedures": "distinct procedure codes over all years",
    "procedure_diversity": "distinct procedure codes in the year",
    "rank_in_specialty": "rank by total allowed amount, highest first; ties share a rank",
    "avg_payment_per_claim": "all payments over total claims",
    "avg_services_per_procedure": "mean services per claim row",
    "avg_payment": "mean payment per service: weighted by services for a procedure, over rows for a provider",
    "median_payment": "exact median of the payment over claim rows",
    "stddev_payment": "sample standard deviation of the payment over claim rows",
    "min_payment": "lowest payment of a claim row",
    "max_payment": "highest payment of a claim row",
    "avg_allowed_amount": "mean allowed amount over claim rows",
    "ratio_to_national": "average payment over the national one",
    "markup_ratio": "mean charge over mean allowed amount",
    "cost_per_beneficiary": "all payments over total beneficiaries",
    "specialty_avg_payment": "mean of the providers' average payments in the specialty and year",
    "specialty_median_payment": "median of the providers' average payments in the specialty and year",
    "payment_z_score": "deviations of the average payment from the specialty's mean",
    "yoy_service_growth": "change in services since the calendar year before, as a fraction",
    "yoy_payment_growth": "change in average payment since the calendar year before, as a fraction",
    "is_high_cost_outlier": "whether the z-score lies beyond 2, in either tail",
    "updated_at": "when the row's year was last written",
}


def data_dictionary(models: Tables) -> DataFrame:
    """Return one row per mart column with its type, description and an example value (the column maximum)."""

    def describe_mart(name: str) -> DataFrame:
        mart = models.read(name)
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field).alias("field"),
                F.lit(data_type).alias("type"),
                F.lit(COLUMN_DESCRIPTIONS[field]).alias("description"),
                F.max(field).cast("string").alias("example"),
            )
            for field, data_type in mart.dtypes
        ]
        return mart.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    return union_all(
        describe_mart(model.name) for model in MODELS.values() if model.layer == "marts"
    )
