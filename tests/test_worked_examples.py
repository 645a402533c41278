"""Tests for analysis queries on datasets small enough to verify by hand. All claims are synthetic."""

import pytest

from claimwright.analysis import queries as analysis
from claimwright.errors import QualityError
from claimwright.models import queries as models
from claimwright.operators.frames import create_small_dataframe
from claimwright.quality import benchmark_keys
from claimwright.quality import queries as quality
from tests.builders import (
    STATES,
    make_df,
    raw_inpatient_row,
    raw_physician_row,
    to_sorted_tuples,
    write_inputs,
)

# Eight values of 10 and one of 100 have a mean of 20 and a sample standard deviation of 30.
VALUES_WITH_OUTLIER = ["10"] * 8 + ["100"]
OUTLIER_Z_SCORE = pytest.approx(8 / 3)


def test_payment_variance_is_attributed_to_billed_specialty(spark, tmp_path):
    rows = [
        raw_physician_row(year="2020", services="2", payment="45"),
        raw_physician_row(year="2020", services="1", payment="66"),
        raw_physician_row(year="2020", avg_mdcr_alowd_amt=None),
        raw_physician_row(
            year="2021", services="4", payment="30", rndrng_prvdr_type="Oncology"
        ),
    ]
    assert to_sorted_tuples(
        analysis.specialty_payment_variance(
            spark, write_inputs(tmp_path, claims_part_b=rows)
        )
    ) == [
        ("Cardiology", 2020, 3, 180, 2 * 15 - 6, 1, 24 / 180),
        ("Oncology", 2021, 4, 240, 120, 0, 0.5),
    ]


def test_volume_drops_include_small_states_and_distinguish_duplicate_loads_from_data_loss(
    spark, tmp_path
):
    def make_claims(state, year, count):
        return [
            raw_physician_row(code=f"C{n}", year=year, rndrng_prvdr_state_abrvtn=state)
            for n in range(count)
        ]

    missing_year_rows = make_claims("AA", "2020", 9)
    halved_rows = make_claims("CC", "2020", 4) + make_claims("CC", "2021", 2)
    duplicate_load_rows = make_claims("BB", "2020", 10) * 4 + make_claims(
        "BB", "2021", 10
    )
    data_dir = write_inputs(
        tmp_path, claims_part_b=missing_year_rows + halved_rows + duplicate_load_rows
    )
    assert to_sorted_tuples(quality.dq_volume_drops(spark, data_dir)) == [
        ("part_b", "AA", 2021, 0, 9, 0, 9, 1.0, 1.0, True),
        ("part_b", "BB", 2021, 10, 40, 10, 10, 0.75, 0.0, False),
    ]


def test_detects_payment_and_utilization_outlier_among_nine_peers(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        claims_part_a=[
            raw_inpatient_row(f"H{n}", discharges="3", payment=value)
            for n, value in enumerate(VALUES_WITH_OUTLIER)
        ],
        claims_part_b=[
            raw_physician_row(f"P{n}", year=year, services=value, payment=value)
            for n, value in enumerate(VALUES_WITH_OUTLIER)
            for year in ("2018", "2020", "2021")
        ],
    )
    payment_columns = [
        "peer_count",
        "peer_avg_payment",
        "peer_stddev_payment",
        "z_score",
        "excess_payment",
    ]
    expected_stats = (9, 20, pytest.approx(30), OUTLIER_Z_SCORE)
    procedure_df = analysis.procedure_outliers(spark, data_dir)
    utilization_df = analysis.utilization_outliers(spark, data_dir)
    persistent_df = analysis.persistent_outliers(spark, data_dir)
    assert to_sorted_tuples(
        analysis.drg_outliers(spark, data_dir), "provider_ccn", *payment_columns
    ) == [("H8", *expected_stats, 3 * 80)]
    assert (
        to_sorted_tuples(procedure_df, "provider_npi", *payment_columns)
        == [("P8", *expected_stats, 100 * 80)] * 3
    )
    assert (
        to_sorted_tuples(utilization_df, "provider_npi", "z_score", "direction")
        == [("P8", OUTLIER_Z_SCORE, "high")] * 3
    )
    assert to_sorted_tuples(persistent_df) == [("P8", 2020, 2021, 2, OUTLIER_Z_SCORE)]


def test_provider_outliers_are_sorted_by_z_score_descending(spark, tmp_path):
    # A single outlier among n otherwise equal values has an absolute z-score of (n - 1) / sqrt(n).
    payments_by_specialty = {
        "A": ["10"] * 8 + ["1"],
        "B": ["10"] * 15 + ["11"],
        "C": VALUES_WITH_OUTLIER,
    }
    rows = [
        raw_physician_row(
            f"{specialty}{n}", payment=payment, rndrng_prvdr_type=specialty
        )
        for specialty, payments in payments_by_specialty.items()
        for n, payment in enumerate(payments)
    ]
    outliers = analysis.provider_outliers(
        spark, write_inputs(tmp_path, claims_part_b=rows)
    ).collect()
    assert [row.provider_npi for row in outliers] == ["B15", "C8", "A8"]
    assert [row.z_score for row in outliers] == pytest.approx([15 / 4, 8 / 3, -8 / 3])


def test_cost_index_compares_payments_to_same_case_mix_at_national_averages(
    spark, tmp_path
):
    # The volume-weighted average payment is (1 * 40 + 3 * 20) / 4 = 25 for code X and 10 for code Y.
    claims = [
        ("A", "X", "2022", "1", "40"),
        ("A", "Y", "2022", "5", "10"),
        ("B", "X", "2022", "3", "20"),
    ]
    data_dir = write_inputs(
        tmp_path,
        claims_part_a=[raw_inpatient_row(*claim) for claim in claims],
        claims_part_b=[raw_physician_row(*claim) for claim in claims],
    )
    expected = [("A", 2022, 6, 90, 75, 1.2), ("B", 2022, 3, 60, 75, 0.8)]
    assert to_sorted_tuples(analysis.provider_cost_index(spark, data_dir)) == expected
    assert to_sorted_tuples(analysis.hospital_cost_index(spark, data_dir)) == expected


def test_drg_percentiles_are_weighted_by_discharges(spark, tmp_path):
    claims = [
        ("H1", "1", "100"),
        ("H2", "3", "200"),
        ("H2", "5", "300"),
        ("H3", "1", "900"),
        ("H4", "0", "5"),
    ]
    rows = [
        raw_inpatient_row(ccn, discharges=count, payment=payment)
        for ccn, count, payment in claims
    ]
    benchmarks_df = models.drg_benchmarks(
        spark, write_inputs(tmp_path, claims_part_a=rows)
    )
    assert to_sorted_tuples(benchmarks_df) == [("039", 2022, 3, 10, 310, 100, 300, 300)]


def test_benchmark_mart_with_invalid_keys_fails_validation(spark, warehouse):
    keys = [
        ("C1", "AA"),
        ("C1", "AA"),
        (None, "AA"),
        (None, "AA"),
        ("C1", "North"),
        ("C1", None),
    ]
    rows = [
        *((code, 2022, "state", geo_name) for code, geo_name in keys),
        ("", 2022, "national", "ALL"),
    ]
    mart_df = create_small_dataframe(
        spark,
        rows,
        "hcpcs_code string, claim_year int, geo_level string, geo_name string",
    )
    warehouse.store(benchmark_keys.MART, mart_df)
    states_df = make_df(spark, "state_codes", STATES)
    assert to_sorted_tuples(benchmark_keys.check_stored_mart(warehouse, states_df)) == [
        (2022, "national", 1, 0, 1, 0, 0, 1, True),
        (2022, "state", 6, 3, 2, 1, 1, 0, False),
    ]
    with pytest.raises(QualityError, match="4 keys"):
        benchmark_keys.check_stored_mart(warehouse, states_df, strict=True)
