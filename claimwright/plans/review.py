"""Provider review list: providers flagged by any outlier or anomaly analysis of the materialized models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.analysis import outliers
from claimwright.ml.anomaly import score_anomalies
from claimwright.models.features import (
    STATS_KEY,
    provider_metrics,
    provider_year_measures,
)
from claimwright.operators.frames import union_all
from claimwright.session import run_concurrently
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

REVIEW_TABLE = "provider_review"
REVIEW_SCHEMA = (
    "provider_npi string, provider_name string, specialty string, state string, total_claims bigint, "
    "payment_z_score double, utilization_flags bigint, procedure_flags bigint, overbilling_years bigint, "
    "outlier_streaks bigint, anomaly_flags bigint, signal_count int"
)


def review_providers(warehouse: Warehouse) -> DataFrame:
    """Write each flagged provider's flag count per analysis and the number of analyses that flagged it.

    Reads only materialized models and does not modify them. Raises before writing anything if one is missing.
    """
    claims = warehouse.read("stg_claims_partb")
    utilization = warehouse.read("mart_provider_utilization")
    metrics = checkpoint(
        provider_metrics(claims).select(*STATS_KEY, "total_services", "avg_payment")
    )
    analyses = {
        "utilization_flags": lambda: outliers.utilization_outliers(metrics),
        "procedure_flags": lambda: outliers.procedure_outliers(claims),
        "overbilling_years": lambda: outliers.detect_overbilling(claims, stored=True),
        "outlier_streaks": lambda: outliers.persistent_outliers(metrics),
        "anomaly_flags": lambda: score_anomalies(
            provider_year_measures(claims), warehouse
        ).where("is_anomaly"),
    }
    payment_outliers, *results = run_concurrently(
        warehouse.spark,
        [lambda: outliers.find_payment_outliers(utilization), *analyses.values()],
    )
    findings = union_all(
        df.select("provider_npi", F.lit(name).alias("by"))
        for name, df in zip(analyses, results)
    )
    provider_flags = (
        findings.unionByName(
            payment_outliers.selectExpr("provider_npi", "z_score"),
            allowMissingColumns=True,
        )
        .groupBy("provider_npi")
        .agg(
            F.max("z_score").alias("payment_z_score"),
            *[F.count_if(F.col("by") == name).alias(name) for name in analyses],
        )
    )
    signals = [F.isnotnull("payment_z_score"), *(F.col(name) > 0 for name in analyses)]
    flagged_providers = utilization.join(provider_flags, "provider_npi")
    flagged_providers = flagged_providers.withColumn(
        "signal_count", sum(signal.cast("int") for signal in signals)
    )
    return warehouse.store(
        REVIEW_TABLE, flagged_providers.to(StructType.fromDDL(REVIEW_SCHEMA))
    )
