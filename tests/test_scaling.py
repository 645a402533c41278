"""Per-task memory, shuffle volume and output must stay small as the input grows. All data is synthetic."""

import json
import re
import tracemalloc
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.analysis.outliers import detect_overbilling
from claimwright.datasets import PART_B
from claimwright.models import features, marts
from claimwright.models.catalog import MODELS
from claimwright.operators import distribution
from claimwright.operators.lookup import LookupJoin
from claimwright.operators.sizing import measure
from claimwright.plans.build import StoredModels
from claimwright.plans.extract import extract_pages, ingest_csv
from claimwright.plans.incremental import refresh_features
from claimwright.plans.wide_lake import WideLake
from claimwright.sources import json_pages
from claimwright.sources.landing import LandingZone
from claimwright.storage.raw import RawTable
from claimwright.storage.tables import Warehouse
from tests.builders import (
    STATES,
    csv_file,
    get_parquet_mtimes,
    make_df,
    make_page_records,
    raw_physician_row,
    pull,
    request,
    staged_physicians,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tests.scans import ScanLog

MEGABYTE = 1 << 20
CLAIMS = 20_000


def _make_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(
        make_df(spark, "api_pulls", [pull()]),
        make_df(spark, "api_pages", [request(1, 0, make_page_records(1))]),
    )


def _make_staged_claims(spark: SparkSession, **column_exprs: str) -> DataFrame:
    """Build staged claims, overriding the given columns with SQL expressions over the row's ``id``."""
    base_df = staged_physicians(spark, [raw_physician_row()]).selectExpr(
        "*", f"explode(sequence(1, {CLAIMS})) AS id"
    )
    return base_df.withColumns(
        {
            name: F.expr(sql).cast(base_df.schema[name].dataType)
            for name, sql in column_exprs.items()
        }
    )


def _measure_max_batch_bytes(spark: SparkSession) -> int:
    """Return the size in bytes of the largest Arrow batch a UDF receives from about 20 MB of text."""

    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    bodies_df = spark.range(100, 300, numPartitions=1).selectExpr(
        "repeat(string(id), 35000) AS body"
    )
    return (
        bodies_df.select(F.arrow_udf(get_batch_bytes, "bigint")("body").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )


def _find_sorts_by_column(log: ScanLog, column: str) -> list[str]:
    return [
        node for node in log.steps("Sort") if re.match(rf"Sort \[[^,]*{column}#", node)
    ]


def test_page_decoding_uses_small_arrow_batches(spark):
    session = spark.newSession()
    assert _make_landing_zone(session).records(PART_B).count() == 1
    assert _measure_max_batch_bytes(session) < 3 * MEGABYTE


def test_medians_are_exact_with_ties_gaps_negatives_and_nulls(any_spark):
    df = any_spark.range(1003).selectExpr(
        "nullif(id % 6, 5) AS key",
        """CASE id % 6
            WHEN 0 THEN IF(id % 12 = 0, -1e12, 3e15)
            WHEN 1 THEN 7
            WHEN 2 THEN 2 + id * 1e-12
            WHEN 3 THEN IF(id % 7 = 0, NULL, hash(id) % 5)
            ELSE hash(id) / 1e6
        END AS amount""",
    )
    actual = dict(
        to_sorted_tuples(distribution.medians(df, ["key"], "amount", "middle"))
    )
    assert actual == pytest.approx(
        dict(to_sorted_tuples(df.groupBy("key").agg(F.median("amount")))),
        rel=1e-14,
        abs=0,
    )


def test_large_page_batch_is_decoded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda decode, _: lambda body: decode)
    decode_pages = json_pages.page_values("body", ["a"])
    bodies = pa.array(json.dumps([{"a": f"{page:0200}"}] * 100) for page in range(1000))
    decode_pages(bodies[:1])
    tracemalloc.start()
    try:
        decoded = decode_pages(bodies)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [int(page[99][0].as_py()) for page in decoded] == list(range(1000))
    assert peak_bytes < bodies.nbytes / 4


def test_median_markup_of_skewed_procedure_avoids_shuffling_claims(
    spark_with_hot_groups, tmp_path
):
    charge_expr = "IF(id = 1, 900, 100 + id / 100)"
    claims_df = _make_staged_claims(
        spark_with_hot_groups,
        avg_submitted_charge=charge_expr,
        avg_medicare_allowed_amount="100",
    )
    with ScanLog(spark_with_hot_groups, tmp_path) as log:
        assert to_sorted_tuples(
            detect_overbilling(claims_df), "row_count", "flagged_rows"
        ) == [(CLAIMS, 1)]
    assert log.rows_shuffled() < CLAIMS / 10
    assert_same_rows(
        detect_overbilling(claims_df, stored=True), detect_overbilling(claims_df)
    )


@pytest.mark.parametrize(
    "measures", [features.provider_stats, features.provider_year_measures]
)
def test_provider_measures_shuffle_each_claim_once_without_per_code_aggregation(
    spark, tmp_path, measures
):
    claims_df = (
        _make_staged_claims(
            spark, provider_npi="id % 2", hcpcs_code="IF(id <= 4, NULL, id % 100)"
        )
        .repartition(3)
        .checkpoint()
    )
    with ScanLog(spark, tmp_path) as log:
        assert (
            to_sorted_tuples(
                measures(claims_df), "procedure_diversity", "total_services"
            )
            == [(50, 5 * CLAIMS)] * 2
        )
    assert log.rows_shuffled() <= CLAIMS
    assert not any("hcpcs_code" in node for node in log.steps("HashAggregate"))


def test_wide_lake_decoding_uses_small_arrow_batches(spark):
    session = spark.newSession()
    lake = WideLake(Warehouse(session), PART_B)
    lake.land(_make_landing_zone(session))
    assert lake.table.read().count() == 1
    assert _measure_max_batch_bytes(session) < 3 * MEGABYTE


def test_csv_ingest_output_file_count_scales_with_runs_not_input_files(
    spark, warehouse
):
    body = (
        ",".join(PART_B.required_columns)
        + "\n"
        + ",".join("1" * len(PART_B.required_columns))
        + "\nshort\n"
    )
    input_files = [
        csv_file(file_id, body, run_date=date(2024, 1, 1 + file_id % 10))
        for file_id in range(300)
    ]
    report_df = ingest_csv(make_df(spark, "csv_files", input_files), warehouse)
    assert to_sorted_tuples(report_df) == [
        (file_id, "accepted", 1, 1, 1) for file_id in range(300)
    ]
    files_per_table = Counter(
        Path(path).parts[0] for path in get_parquet_mtimes(warehouse.root)
    )
    assert len(files_per_table) == 2
    assert max(files_per_table.values()) < 10 + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_raw_table_is_partitioned_by_year_without_sorting(spark, tmp_path):
    session = spark.newSession()
    years = [2013 + i % 12 for i in range(36)]
    claims_df = make_df(
        session,
        "claims_part_b",
        [raw_physician_row(run_date=date(year, 1, 1)) for year in years],
    )
    with ScanLog(session, tmp_path) as log:
        raw_table = RawTable(Warehouse(session), PART_B).create(claims_df.coalesce(1))
    assert not log.steps("Sort")
    assert to_sorted_tuples(raw_table.read(), "lake_year") == sorted(zip(years))


def test_bodies_are_not_sorted_when_accepted_pages_exceed_broadcast_threshold(
    spark_at_scale, tmp_path
):
    pages_df = _make_landing_zone(spark_at_scale).accepted_pages()
    with ScanLog(spark_at_scale, tmp_path) as log:
        assert to_sorted_tuples(pages_df, "body") == [
            (json.dumps(make_page_records(1)),)
        ]
    assert not log.steps("Sort")


def test_year_partition_is_overwritten_without_sorting(spark, warehouse, tmp_path):
    lake = extract_pages(_make_landing_zone(spark), warehouse)
    raw_table = RawTable(warehouse, PART_B).create(
        make_df(spark, "claims_part_b", [raw_physician_row(code="old")])
    )
    with ScanLog(spark, tmp_path / "events") as log:
        raw_table.replace_years(lake)
    assert not _find_sorts_by_column(log, "lake_year")
    assert to_sorted_tuples(raw_table.read(), "hcpcs_cd") == [("C0",)]


def test_feature_table_rebuild_avoids_per_code_aggregation(spark, warehouse, tmp_path):
    MODELS["stg_claims_partb"].write(
        warehouse,
        staged_physicians(spark, [raw_physician_row(code=code) for code in "ABA"]),
    )
    with ScanLog(spark, tmp_path / "events") as log:
        StoredModels(warehouse, warehouse).rebuild("mart_ml_features").require_success()
    assert not any("hcpcs_code" in node for node in log.steps("HashAggregate"))
    assert to_sorted_tuples(
        warehouse.read("mart_ml_features"), "procedure_diversity", "total_services"
    ) == [(2, 30)]


def test_refresh_avoids_sort_on_write_and_per_code_aggregation(
    spark, warehouse, tmp_path
):
    with ScanLog(spark, tmp_path / "events") as log:
        assert refresh_features(
            make_df(spark, "claims_part_b", [raw_physician_row(year="2020")] * 2),
            warehouse,
        ) == [2020, 2021]
    assert not _find_sorts_by_column(log, "load_id") and not _find_sorts_by_column(
        log, "claim_year"
    )
    assert not any("hcpcs_code" in node for node in log.steps("HashAggregate"))


def test_facts_are_shuffled_once_for_multiple_lookup_joins(spark_at_scale, tmp_path):
    facts_df = spark_at_scale.range(CLAIMS).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 9, 8)) AS key"
    )
    first_lookup_df = spark_at_scale.range(12).selectExpr(
        "id % 6 AS key", "id AS first"
    )
    second_lookup_df = spark_at_scale.range(6).selectExpr(
        "id % 3 AS key", "id AS second"
    )
    joined_df = LookupJoin.choose(
        facts_df, measure(first_lookup_df), ["key"]
    ).join_each(facts_df, [(first_lookup_df, "inner"), (second_lookup_df, "left")])
    with ScanLog(spark_at_scale, tmp_path) as log:
        actual = to_sorted_tuples(joined_df)
    assert actual == to_sorted_tuples(
        facts_df.join(first_lookup_df, "key").join(second_lookup_df, "key", "left")
    )
    assert log.rows_shuffled() < 1.1 * CLAIMS


def test_benchmarks_of_skewed_procedure_avoid_shuffling_payments(
    spark, spark_with_hot_groups, tmp_path
):
    def compute_benchmarks(session: SparkSession) -> list[tuple]:
        claims_df = _make_staged_claims(
            session, provider_npi="id % 7", avg_medicare_payment="id / 100"
        )
        return to_sorted_tuples(
            MODELS["mart_procedure_benchmarks"].build(
                claims_df, make_df(session, "state_codes", STATES)
            )
        )

    with ScanLog(spark_with_hot_groups, tmp_path) as log:
        actual_rows = compute_benchmarks(spark_with_hot_groups)
    for actual, expected in zip(actual_rows, compute_benchmarks(spark), strict=True):
        assert actual[:6] == expected[:6] and actual[6:] == pytest.approx(
            expected[6:], rel=1e-12
        )
    assert log.rows_shuffled() < CLAIMS / 2


def test_refresh_sorts_larger_input_with_more_tasks_not_larger_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # Long, incompressible codes produce many megabytes of data from few rows.
    code_expr = F.expr(
        "array_join(transform(sequence(1, 8), part -> sha2(concat(id, '/', part), 512)), '')"
    )

    def measure_max_task_rows(claim_count: int) -> int:
        base_df = make_df(session, "claims_part_b", [raw_physician_row()]).selectExpr(
            "*", f"explode(sequence(1, {claim_count})) AS id"
        )
        raw_df = base_df.withColumns(
            {"rndrng_npi": F.expr("string((id - 1) div 20)"), "hcpcs_cd": code_expr}
        )
        warehouse = Warehouse(session)
        with ScanLog(session, tmp_path / str(claim_count)) as log:
            refresh_features(raw_df, warehouse)
        features_df = warehouse.read("mart_ml_features")
        assert to_sorted_tuples(
            features_df, "procedure_diversity", "total_services"
        ) == [(20, 200)] * (claim_count // 20)
        assert log.rows_shuffled() < 1.5 * claim_count
        return log.most_rows_dealt_to_a_task()

    assert measure_max_task_rows(3 * CLAIMS) < 1.5 * measure_max_task_rows(CLAIMS)


@pytest.mark.parametrize(
    "totals", [marts.provider_totals, marts.provider_utilization_in_one_pass]
)
def test_provider_totals_are_shuffled_per_provider_not_per_code(
    spark, tmp_path, totals
):
    code_expr = "IF(id % 10 = 0 OR id <= 10, NULL, id % 999)"
    claims_df = (
        _make_staged_claims(spark, provider_npi="id % 10", hcpcs_code=code_expr)
        .repartition(3)
        .checkpoint()
    )
    with ScanLog(spark, tmp_path) as log:
        actual = to_sorted_tuples(
            totals(claims_df), "unique_procedures", "total_claims"
        )
    assert actual == [(0, CLAIMS)] + [(999, CLAIMS)] * 9
    assert log.rows_shuffled() < CLAIMS / 100
