"""Not-null, uniqueness and accepted-geography checks on the key of the procedure benchmark mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.errors import QualityError
from claimwright.functions.text import concat_matching_labels
from claimwright.models.marts import PROCEDURE_AREA
from claimwright.operators.frames import create_small_dataframe
from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MART = "mart_procedure_benchmarks"
FAILURES_TABLE = "test_failures/dq_benchmark_keys"

_FAILURE_REASONS = ("null_key", "repeated_key", "bad_area")


def _flag_invalid_keys(mart: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return each distinct key with its ``row_count`` and one flag per failure reason."""
    national_area = create_small_dataframe(
        mart.sparkSession, [("national", "ALL")], "geo_level string, geo_name string"
    )
    valid_areas = national_area.union(
        state_codes.selectExpr("stack(2, 'region', region_name, 'state', state_code)")
    ).distinct()
    key_counts = mart.groupBy(*PROCEDURE_AREA).agg(F.count("*").alias("row_count"))
    has_null = " OR ".join(f"{column} IS NULL" for column in PROCEDURE_AREA)
    return join_lookup(
        key_counts,
        valid_areas.withColumn("accepted", F.lit(True)),
        valid_areas.columns,
        "left",
    ).selectExpr(
        *key_counts.columns,
        f"{has_null} AS null_key",
        f"row_count > 1 AND NOT ({has_null}) AS repeated_key",
        "accepted IS NULL AND geo_level IS NOT NULL AND geo_name IS NOT NULL AS bad_area",
    )


def check_stored_mart(
    warehouse: Warehouse, state_codes: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the invalid keys with their ``reasons`` and return failure counts per year and geographic level."""
    key_flags = checkpoint(_flag_invalid_keys(warehouse.read(MART), state_codes))
    reasons = concat_matching_labels(
        {reason: F.col(reason) for reason in _FAILURE_REASONS}
    ).alias("reasons")
    invalid_keys = key_flags.where(" OR ".join(_FAILURE_REASONS)).select(
        *PROCEDURE_AREA, "row_count", reasons
    )
    failures = warehouse.store(FAILURES_TABLE, invalid_keys)
    if strict and (failure_count := failures.count()):
        raise QualityError(f"{failure_count} keys of {MART} fail; see {FAILURES_TABLE}")
    report = key_flags.groupBy("claim_year", "geo_level").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(IF(null_key, row_count, 0)) AS null_keys"),
        F.expr("count_if(NOT null_key) AS key_count"),
        F.expr("count_if(repeated_key) AS repeated_keys"),
        F.expr("sum(IF(bad_area, row_count, 0)) AS bad_areas"),
        F.expr("sum(IF(hcpcs_code = '', row_count, 0)) AS empty_codes"),
    )
    return report.selectExpr("*", "null_keys + repeated_keys + bad_areas = 0 AS passed")
