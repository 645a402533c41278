"""Profiling report: six exploratory analysis tables computed from one snapshot of the claims."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.analysis import costs, exploration
from claimwright.models.intermediate import claim_lines
from claimwright.operators.frames import union_all
from claimwright.session import run_concurrently
from claimwright.sources.inputs import Tables
from claimwright.storage.tables import Warehouse


def write_profile_report(models: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the tables under ``report/`` and return the row count and control total read back from each."""
    inpatient = models.read("stg_claims_parta")
    physician = models.read("stg_claims_partb")
    lines = claim_lines(inpatient, physician)
    totals = costs.aggregate_procedure_totals(physician)
    by_volume = costs.top_procedures_by_volume
    by_cost = costs.top_procedures_by_cost
    sections = {
        "eda_column_profile": (
            "null_count",
            lambda: exploration.profile_staged_columns(inpatient, physician),
        ),
        "eda_payment_histogram": (
            "row_count",
            lambda: exploration.build_payment_histogram(lines),
        ),
        "top_procedures_by_volume": (
            "total_services",
            lambda: by_volume(physician, totals=totals),
        ),
        "top_procedures_by_cost": (
            "total_services",
            lambda: by_cost(physician, totals=totals),
        ),
        "eda_state_payment": (
            "provider_count",
            lambda: exploration.aggregate_payments_by_state(physician),
        ),
        "eda_correlations": (
            "pair_count",
            lambda: exploration.compute_feature_correlations(
                models.read("mart_ml_features")
            ),
        ),
    }

    def write_section(name: str) -> DataFrame:
        control_column, build_section = sections[name]
        return warehouse.store(f"report/{name}", build_section()).agg(
            F.lit(name).alias("section_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(control_column)).alias("control_total"),
        )

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(write_section, name) for name in sections]
        )
    )
