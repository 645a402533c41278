"""Test staging and feature models on small sets of synthetic claims with hand-calculated expected results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from claimwright.datasets import PART_A, PART_B, get_dataset
from claimwright.errors import MissingColumnsError
from claimwright.models import features, marts, staging
from claimwright.models.catalog import MODELS, LazyModels, get_models_with_dependents
from claimwright.quality.checks import feature_grain_violations
from claimwright.sources.inputs import EmptyInputs, InputFolder
from tests.builders import (
    make_df,
    raw_inpatient_row,
    raw_physician_row,
    staged_physicians,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows


def test_staging_trims_only_spaces_and_keeps_duplicates(spark):
    row = raw_physician_row(" \t42 ", "", rndrng_prvdr_type="\N{NO-BREAK SPACE}Eye ")
    staged_rows = to_sorted_tuples(
        staged_physicians(spark, [row, row]),
        "provider_npi",
        "hcpcs_code",
        "provider_specialty",
    )
    assert staged_rows == [("\t42", "", "\N{NO-BREAK SPACE}Eye")] * 2


def test_every_raw_row_is_staged_or_rejected_with_all_reasons(spark):
    valid_rows = [
        raw_physician_row(year="2013", services="0.5", payment="-0.004"),
        raw_physician_row(year=str(date.today().year - 1)),
    ]
    invalid_rows = [
        raw_physician_row(None, None, "2012", "0.4", "-0.005"),
        raw_physician_row(services="many"),
        raw_physician_row(year=str(date.today().year + 2)),
    ]
    raw_df = make_df(spark, "claims_part_b", valid_rows + invalid_rows)
    rejected_df = staging.rejected_claims(raw_df, PART_B)
    assert staging.stage_claims(raw_df, PART_B).count() == len(valid_rows)
    assert to_sorted_tuples(rejected_df, "reasons") == [
        ("npi,hcpcs,services,payment,year",),
        ("services",),
        ("year",),
    ]
    counts_by_reason = dict(
        to_sorted_tuples(staging.count_rejects_by_reason(rejected_df))
    )
    assert counts_by_reason == {
        "npi": 1,
        "hcpcs": 1,
        "services": 2,
        "payment": 1,
        "year": 2,
    }


def test_inpatient_staging_requires_only_identifier_columns(spark):
    raw_df = make_df(
        spark,
        "claims_part_a",
        [
            raw_inpatient_row(year="FY21", discharges="-3", payment=None),
            raw_inpatient_row(drg=None),
        ],
    )
    staged_df = staging.stage_claims(raw_df, PART_A)
    assert to_sorted_tuples(
        staged_df, "drg_code", "claim_year", "total_discharges"
    ) == [("039", None, -3)]


def test_missing_raw_columns_raise_error_listing_their_names(spark, tmp_path):
    raw_df = make_df(spark, "claims_part_b", [raw_physician_row()]).drop(
        "tot_benes", "year"
    )
    raw_df.write.parquet(str(tmp_path / "claims_part_b.parquet"))
    with pytest.raises(MissingColumnsError, match="tot_benes, year"):
        staging.stage_claims(raw_df, PART_B)
    with pytest.raises(MissingColumnsError, match="tot_benes, year"):
        InputFolder(spark, tmp_path).read("claims_part_b")


def test_provider_attributes_come_from_single_row_in_latest_year(spark):
    rows = [
        raw_physician_row(year="2019", rndrng_prvdr_last_org_name="Aaron"),
        raw_physician_row(year="2022", rndrng_prvdr_last_org_name=None),
        raw_physician_row(
            year="2022", rndrng_prvdr_last_org_name="Zed", rndrng_prvdr_type=None
        ),
    ]
    providers_df = staging.providers(staged_physicians(spark, rows))
    attributes = to_sorted_tuples(
        providers_df,
        "provider_name",
        "provider_specialty",
        "first_year",
        "years_active",
    )
    assert attributes == [("Zed", None, 2019, 2)]


def test_provider_means_are_unweighted_and_payment_per_claim_is_weighted(spark):
    rows = [
        raw_physician_row(services="1", payment="10"),
        raw_physician_row(code="C2", services="7", payment="30.02"),
    ]
    claims_df = staged_physicians(spark, rows)
    stats = features.provider_stats(claims_df).first()
    assert (stats.procedure_diversity, stats.avg_payment, stats.markup_ratio) == (
        2,
        20.01,
        2.0,
    )
    assert stats.cost_per_beneficiary == pytest.approx((10 + 7 * 30.02) / 10)
    assert marts.provider_totals(claims_df).first().avg_payment_per_claim == Decimal(
        "27.52"
    )


def test_ratios_are_null_for_zero_beneficiaries_or_allowed_amount(spark):
    stats_df = features.provider_stats(
        staged_physicians(
            spark, [raw_physician_row(tot_benes="0", avg_mdcr_alowd_amt="0")]
        )
    )
    assert to_sorted_tuples(
        stats_df, "cost_per_beneficiary", "markup_ratio", "stddev_payment"
    ) == [(None, None, None)]


def test_yoy_growth_compares_only_consecutive_calendar_years(spark):
    yearly_values = [("2019", "10", "0"), ("2020", "15", "5"), ("2022", "30", "9")]
    rows = [
        raw_physician_row(year=year, services=services, payment=payment)
        for year, services, payment in yearly_values
    ]
    claims_df = staged_physicians(spark, rows)
    growth_df = features.year_over_year(features.provider_stats(claims_df))
    expected = [(2019, None, None), (2020, 0.5, None), (2022, None, None)]
    assert (
        to_sorted_tuples(
            growth_df, "claim_year", "yoy_service_growth", "yoy_payment_growth"
        )
        == expected
    )


def test_grain_check_predicts_feature_table_join_fanout(spark):
    year_states = [
        ("2021", "AA"),
        ("2021", "BB"),
        ("2022", "AA"),
        ("2022", "BB"),
        ("2022", "CC"),
    ]
    claims_df = staged_physicians(
        spark,
        [
            raw_physician_row(year=year, rndrng_prvdr_state_abrvtn=state)
            for year, state in year_states
        ],
    )
    assert to_sorted_tuples(
        features.ml_features(claims_df).groupBy("claim_year").count()
    ) == [(2021, 4), (2022, 18)]
    assert to_sorted_tuples(
        feature_grain_violations(claims_df), "claim_year", "feature_rows"
    ) == [(2021, 4), (2022, 18)]
    assert features.provider_year_features(claims_df).count() == 2


def test_outlier_label_includes_low_tail_and_excludes_flat_fees_and_null_specialty(
    spark,
):
    payments = {
        "Eye": ["100"] * 9 + ["1"],
        "Flat": ["33.33"] * 10,
        None: ["100"] * 9 + ["9000"],
    }
    rows = [
        raw_physician_row(
            f"{specialty}{i}", payment=payment, rndrng_prvdr_type=specialty
        )
        for specialty, amounts in payments.items()
        for i, payment in enumerate(amounts)
        for _ in range(i + 1)
    ]
    features_df = features.ml_features(staged_physicians(spark, rows))
    assert to_sorted_tuples(
        features_df.where("is_high_cost_outlier"),
        "provider_npi",
        "specialty_median_payment",
    ) == [("Eye9", 100.0)]
    assert (
        features_df.where(
            "payment_z_score IS NULL AND NOT is_high_cost_outlier"
        ).count()
        == 20
    )


@pytest.mark.parametrize(
    "name", [name for name, model in MODELS.items() if model.build_keys]
)
def test_keys_only_mart_matches_full_mart_rows(spark, awkward_data, name):
    inputs = InputFolder(spark, awkward_data)
    keys_df = LazyModels(inputs, keys_only=True).read(name)
    if "row_weight" in keys_df.columns:
        keys_df = keys_df.selectExpr(
            "*", "explode(sequence(1, row_weight)) AS copy"
        ).drop("row_weight", "copy")
    assert_same_rows(keys_df, LazyModels(inputs).read(name).select(*keys_df.columns))


def test_data_dictionary_documents_every_model_column(spark):
    data_dictionary = (
        Path(__file__).parents[1] / "docs" / "data_dictionary.md"
    ).read_text(encoding="utf-8")
    sections = dict(
        section.split("\n", 1) for section in data_dictionary.split("\n### ")
    )
    for name, model in MODELS.items():
        columns = model.audited(LazyModels(EmptyInputs(spark)).read(name)).columns
        assert [
            column for column in columns if f"`{column}`" not in sections[name]
        ] == []


def test_dependents_are_in_build_order_and_unknown_names_raise():
    assert get_models_with_dependents(["stg_providers"]) == [
        "stg_providers",
        "int_claims_joined",
        "mart_provider_utilization",
    ]
    with pytest.raises(ValueError, match="unknown models"):
        get_models_with_dependents(["mart_of_nothing"])
    with pytest.raises(ValueError, match="unknown dataset"):
        get_dataset("PART_B")
