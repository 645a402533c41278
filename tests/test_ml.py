"""Test fitted models against brute-force references or holdout data. Patients and altered amounts are synthetic."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimwright.datasets import PART_B
from claimwright.ml import procedure_payment, provider_cost, queries, stays
from claimwright.models.staging import read_staged
from claimwright.operators.frames import create_small_dataframe
from claimwright.session import run_concurrently
from claimwright.storage.tables import Warehouse
from tests.builders import raw_physician_row, to_sorted_tuples, write_inputs
from tests.comparing import assert_same_rows, expected_rows

PERSISTING_QUERIES = [
    queries.predict_procedure_payment,
    queries.predict_provider_cost,
    queries.classify_high_cost_outliers,
    queries.provider_anomaly_scores,
    queries.provider_peer_groups,
]


def _fit_all(
    spark, data_dir: str, output_dir: str | None = None
) -> dict[str, pd.DataFrame]:
    results = run_concurrently(
        spark,
        [partial(query, spark, data_dir, output_dir) for query in PERSISTING_QUERIES],
    )
    return {
        query.__name__: df.toArrow().to_pandas()
        for query, df in zip(PERSISTING_QUERIES, results)
    }


def _get_expected_pdf(name: str, data_dir: str, *float_columns: str) -> pd.DataFrame:
    return (
        expected_rows(name, data_dir)
        .to_pandas()
        .astype(dict.fromkeys(float_columns, float))
    )


def _mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(
        np.log1p(np.asarray(predicted, float)) - np.log1p(np.asarray(actual, float))
    ).mean()


@pytest.fixture(scope="module")
def store(spark) -> Warehouse:
    return Warehouse(spark)


@pytest.fixture(scope="module")
def fitted(spark, medium_data, store) -> dict[str, pd.DataFrame]:
    return _fit_all(spark, medium_data, store.root)


def test_payment_predictions_beat_per_code_median_baseline(fitted, store, medium_data):
    predictions_pdf = fitted["predict_procedure_payment"]
    claims_pdf = _get_expected_pdf(
        "stg_claims_partb", medium_data, "avg_medicare_payment"
    )
    is_training = claims_pdf.claim_year < claims_pdf.claim_year.max()
    train_pdf = claims_pdf[is_training]
    medians = predictions_pdf.hcpcs_code.map(
        train_pdf.groupby("hcpcs_code").avg_medicare_payment.median()
    )
    baseline_error = _mean_absolute_log_error(
        medians.fillna(train_pdf.avg_medicare_payment.median()),
        predictions_pdf.actual_payment,
    )
    model_error = _mean_absolute_log_error(
        predictions_pdf.predicted_payment, predictions_pdf.actual_payment
    )

    assert len(predictions_pdf) == len(
        claims_pdf[~is_training].groupby(["provider_npi", "hcpcs_code"])
    )
    assert model_error <= 0.9 * baseline_error
    assert tuple(store.read("procedure_payment/accuracy").first()) == pytest.approx(
        (model_error, baseline_error)
    )


def test_cost_predictions_beat_median_and_are_comparable_to_naive_baseline(
    fitted, store
):
    predictions_pdf = fitted["predict_provider_cost"]
    forecasts = (
        predictions_pdf.predicted_total,
        predictions_pdf.previous_total.astype(float).median(),
        predictions_pdf.previous_total,
    )
    model_error, median_error, naive_error = (
        _mean_absolute_log_error(forecast, predictions_pdf.actual_total)
        for forecast in forecasts
    )
    assert model_error <= min(0.75 * median_error, 1.1 * naive_error)
    assert tuple(store.read("provider_cost/accuracy").first()) == pytest.approx(
        (model_error, median_error, naive_error)
    )


def test_outlier_classifier_meets_minimum_roc_auc(fitted, store):
    predictions_pdf = fitted["classify_high_cost_outliers"]
    positive_scores, negative_scores = (
        predictions_pdf.outlier_score[
            predictions_pdf.is_high_cost_outlier == label
        ].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert store.read("high_cost_outlier/accuracy").first().roc_auc == pytest.approx(
        roc_auc
    )


def test_anomaly_scores_are_mahalanobis_distances(fitted, medium_data):
    features_pdf = _get_expected_pdf("provider_year_features", medium_data).query(
        "avg_payment > 0 and markup_ratio > 0"
    )
    scored_pdf = features_pdf.merge(
        fitted["provider_anomaly_scores"],
        on=["provider_npi", "provider_specialty", "claim_year"],
    )
    assert (
        len(scored_pdf) == len(features_pdf) == len(fitted["provider_anomaly_scores"])
    )
    for _, year_pdf in scored_pdf.groupby("claim_year"):
        points = np.log(
            year_pdf[
                ["total_services", "procedure_diversity", "avg_payment", "markup_ratio"]
            ].to_numpy(float)
        )
        centered = points - points.mean(axis=0)
        distances = np.sqrt(
            (centered @ np.linalg.inv(np.cov(points.T)) * centered).sum(axis=1)
        )
        assert year_pdf.anomaly_score.to_numpy() == pytest.approx(distances)
        assert list(year_pdf.is_anomaly) == list(distances > 4)


def test_peer_group_clusters_are_compact_and_deterministic(spark, fitted, medium_data):
    feature_columns = ["total_claims", "unique_procedures", "avg_payment_per_claim"]
    providers_pdf = _get_expected_pdf(
        "mart_provider_utilization", medium_data, *feature_columns
    )
    clustered_pdf = providers_pdf.merge(
        fitted["provider_peer_groups"], on="provider_npi", validate="one_to_one"
    )
    log_features = np.log1p(clustered_pdf[feature_columns])
    points = (log_features - log_features.mean()) / log_features.std()
    distances = np.linalg.norm(
        points.to_numpy()[:, None]
        - points.groupby(clustered_pdf.peer_group).mean().to_numpy(),
        axis=2,
    )

    assert len(clustered_pdf) == len(providers_pdf) and set(
        clustered_pdf.peer_group
    ) == set(range(8))
    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        distances[clustered_pdf.index, clustered_pdf.peer_group]
    )
    assert (distances.argmin(axis=1) == clustered_pdf.peer_group).mean() >= 0.95
    assert (clustered_pdf.distance**2).sum() <= 0.35 * (points**2).to_numpy().sum()
    rerun_assignments = to_sorted_tuples(
        queries.provider_peer_groups(spark, medium_data), "provider_npi", "peer_group"
    )
    assert rerun_assignments == sorted(
        zip(clustered_pdf.provider_npi, clustered_pdf.peer_group)
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_price_effects_match_alternating_means_in_pandas(
    session, awkward_data, request
):
    spark = request.getfixturevalue(session)
    claims_pdf = _get_expected_pdf(
        "stg_claims_partb", awkward_data, "avg_medicare_payment"
    ).query("avg_medicare_payment > 0")
    log_payment = np.log(claims_pdf.avg_medicare_payment)
    provider_effect = 0
    for _ in range(10):
        procedure_effect = (
            (log_payment - provider_effect)
            .groupby([claims_pdf.hcpcs_code, claims_pdf.claim_year])
            .transform("mean")
        )
        provider_effect = (
            (log_payment - procedure_effect)
            .groupby(claims_pdf.provider_npi)
            .transform("mean")
        )
    factors = dict(
        to_sorted_tuples(
            queries.provider_price_effects(spark, awkward_data),
            "provider_npi",
            "price_factor",
        )
    )
    assert factors == pytest.approx(
        dict(zip(claims_pdf.provider_npi, np.exp(provider_effect)))
    )


@pytest.mark.parametrize(
    ("model", "actual"),
    [(procedure_payment, "actual_payment"), (provider_cost, "actual_total")],
)
def test_holdout_year_amounts_do_not_leak_into_predictions(
    spark, awkward_data, model, actual
):
    claims_df = read_staged(spark, awkward_data, PART_B)
    altered_df = claims_df.withColumns(
        {
            name: F.expr(f"IF(claim_year = 2024, 3, {name})")
            for name in ("total_services", "avg_medicare_payment")
        }
    )
    tasks = [
        partial(model.predict_latest_year, df, Warehouse(spark))
        for df in (claims_df, altered_df)
    ]
    original_result_df, altered_result_df = run_concurrently(spark, tasks)
    assert to_sorted_tuples(original_result_df, actual) != to_sorted_tuples(
        altered_result_df, actual
    )
    assert_same_rows(original_result_df.drop(actual), altered_result_df.drop(actual))


def test_models_handle_identical_and_unseen_providers(spark, tmp_path):
    rows = [
        raw_physician_row(str(npi), year=year)
        for npi in range(12)
        for year in ("2021", "2022")
    ]
    unseen_provider = raw_physician_row(
        "new",
        "NEW",
        payment="0",
        rndrng_prvdr_type="New",
        rndrng_prvdr_state_abrvtn=None,
    )
    results = _fit_all(
        spark, write_inputs(tmp_path, claims_part_b=[*rows, unseen_provider])
    )
    assert list(
        results["predict_procedure_payment"].predicted_payment
    ) == pytest.approx([50] * 13)
    assert list(results["predict_provider_cost"].predicted_total) == pytest.approx(
        [500] * 12
    )
    assert (
        results["classify_high_cost_outliers"].outlier_score.nunique(dropna=False) == 1
    )
    assert results["provider_anomaly_scores"].anomaly_score.isna().all()
    assert sorted(results["provider_peer_groups"].group_size) == [1] + [12] * 12


def test_empty_input_returns_empty_results(spark, empty_data):
    assert all(pdf.empty for pdf in _fit_all(spark, empty_data).values())


def test_readmission_window_is_1_to_30_days_after_discharge(spark):
    # Each case is (patient, admission day, discharge day, expected prior stays, expected readmission flag).
    cases = [
        ("back on day 30", 0, 2, 0, True),
        ("back on day 30", 32, 33, 1, False),
        ("back on day 31", 0, 2, 0, False),
        ("back on day 31", 33, 33, 1, False),
        ("transferred", 0, 2, 0, False),
        ("transferred", 2, 400, 0, False),
        ("too recent", 500, 501, 0, None),
    ]
    base_date = date(2020, 1, 1)
    rows = [
        (patient, base_date + timedelta(start), base_date + timedelta(end))
        for patient, start, end, *_ in cases
    ]
    stays_df = create_small_dataframe(
        spark, rows, "patient_id string, admitted_on date, discharged_on date"
    )
    history_df = stays.with_patient_history(stays_df)
    assert to_sorted_tuples(history_df) == sorted(
        (*stay, *case[3:]) for stay, case in zip(rows, cases)
    )


def test_readmission_scores_rank_holdout_year_better_than_chance(spark, medium_data):
    scores = queries.readmission_risk_scores(spark, medium_data).collect()
    positive_scores = np.array([row.risk_score for row in scores if row.readmitted])
    negative_scores = np.array(
        [row.risk_score for row in scores if row.readmitted is False]
    )
    assert all(0 <= row.risk_score <= 1 for row in scores)
    assert (positive_scores[:, None] > negative_scores).mean() > 0.6
