"""Sketch estimates must stay within their stated error bounds of the exact values. All claims are synthetic."""

import math

import pytest

from claimwright.analysis import queries, sketches
from claimwright.datasets import PART_B
from claimwright.models.staging import read_staged
from tests.builders import to_sorted_tuples


@pytest.fixture(scope="module")
def claims(spark, awkward_data):
    """Return the edge-case claims plus one procedure with more providers than a sketch can count exactly."""
    high_cardinality_df = spark.range(120_000, numPartitions=4).selectExpr(
        "string(id % 70001) AS provider_npi",
        "'BUSY' AS hcpcs_code",
        "int(2020 + id % 2) AS claim_year",
        "cast(pmod(hash(id), 1000000) / 100 AS decimal(18,2)) AS avg_medicare_payment",
    )
    return high_cardinality_df.unionByName(
        read_staged(spark, awkward_data, PART_B).select(*high_cardinality_df.columns)
    )


def test_percentiles_are_observed_payments_within_one_percent_rank_error(claims):
    payments_by_group = (
        claims.toArrow()
        .to_pandas()
        .groupby(["hcpcs_code", "claim_year"])
        .avg_medicare_payment.agg(sorted)
    )
    estimates = sketches.estimate_payment_percentiles(claims).collect()
    assert len(estimates) == len(payments_by_group)
    for row in estimates:
        payments = payments_by_group[row.hcpcs_code, row.claim_year]
        assert row.row_count == len(payments)
        for percentile in sketches.PERCENTILES:
            min_rank = math.floor((percentile - 1) * len(payments) / 100)
            max_rank = math.ceil((percentile + 1) * len(payments) / 100)
            assert row[f"p{percentile}"] in payments[max(min_rank - 1, 0) : max_rank]


def test_provider_estimates_are_within_tolerance_and_deduplicated_across_years(claims):
    claims_pdf = claims.toArrow().to_pandas()
    expected = (
        claims_pdf.groupby(["hcpcs_code", "claim_year"])
        .provider_npi.nunique()
        .to_dict()
    )
    expected |= {
        (code, None): count
        for code, count in claims_pdf.groupby("hcpcs_code")
        .provider_npi.nunique()
        .items()
    }
    estimates = sketches.estimate_distinct_providers(
        sketches.build_provider_sketches(claims)
    ).collect()
    actual = {
        (row.hcpcs_code, row.claim_year): row.provider_estimate for row in estimates
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_estimates_are_reproducible_from_stored_sketches(spark, small_data, warehouse):
    estimates_df = queries.approx_distinct_providers(spark, small_data, warehouse.root)
    assert to_sorted_tuples(estimates_df) == to_sorted_tuples(
        sketches.estimate_distinct_providers(
            warehouse.read("procedure_provider_sketches")
        )
    )
