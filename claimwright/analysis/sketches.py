"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.models.intermediate import PROCEDURE_YEAR

PERCENTILES = (25, 50, 75, 95)

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# A sketch has at most 2 ** 13 registers (8 KB), giving a standard error of about 1%.
HLL_PRECISION_BITS = 13


def estimate_payment_percentiles(
    physician_claims: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate payment percentiles per procedure and year. Each estimate is an observed payment value."""
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        physician_claims.groupBy(*PROCEDURE_YEAR)
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("avg_medicare_payment", fractions, accuracy).alias(
                "estimates"
            ),
        )
        .selectExpr(
            *PROCEDURE_YEAR,
            "row_count",
            *[
                f"estimates[{index}] AS p{percent}"
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def build_provider_sketches(
    physician_claims: DataFrame, precision_bits: int = HLL_PRECISION_BITS
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of provider NPIs per procedure and year."""
    return physician_claims.groupBy(*PROCEDURE_YEAR).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("provider_npi", precision_bits).alias("sketch"),
    )


def estimate_distinct_providers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per procedure and year, plus an all-years total with a null year.

    The totals merge the yearly sketches, which avoids rescanning claims or double-counting providers.
    """
    merged_sketches = sketches.groupBy("hcpcs_code").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        *PROCEDURE_YEAR,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("provider_estimate"),
    )
