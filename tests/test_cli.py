"""End-to-end CLI tests, from raw files to mart queries. All claims are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimwright.cli import main
from claimwright.registry import discover_queries
from tests.builders import (
    RUN_DATE,
    inpatient_record,
    make_page_records,
    physician_record,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner using empty inputs and a shared warehouse. Each call returns (exit code, output)."""
    path_args = [
        "--data",
        write_inputs(tmp_path / "inputs"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]

    def run_command(*args) -> tuple[int, str]:
        return main([*map(str, args), *path_args]), "".join(capsys.readouterr())

    return run_command


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_file_drop_is_loaded_into_marts(run, tmp_path):
    drop_dir = tmp_path / "drop"
    record = physician_record(code="FROM-CSV")
    for relative_path, text in {
        f"part_a/{RUN_DATE}/0.json": json.dumps([inpatient_record()]),
        f"part_b/{RUN_DATE}/0.json": json.dumps(make_page_records(2)),
        f"part_b/{RUN_DATE}/extra.csv": f"{','.join(record)}\n{','.join(record.values())}\n",
    }.items():
        (drop_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (drop_dir / relative_path).write_text(text)

    assert run("daily", RUN_DATE, "--drop", drop_dir, "--through", "load")[0] == 0
    assert run("extract", "--drop", drop_dir, "--channel", "csv")[0] == 0
    assert run("load", "--channel", "csv")[0] == 0
    assert run("build")[0] == 0
    assert (
        "30 claims"
        in run(
            "sql", "SELECT total_claims || ' claims' FROM mart_provider_utilization"
        )[1]
    )
    exit_code, output = run("test")
    assert exit_code == 1 and "failed tests: dq_row_count (2)\n" in output
    assert {"dq_row_count", "stg_providers"} <= set(run("tables")[1].split())


def test_queries_read_loaded_run_and_preserve_it_in_marts(run, tmp_path):
    peer_records = [
        physician_record(f"P{i}", payment="900" if i == 7 else "50") for i in range(12)
    ]
    for dataset, records in (
        ("part_a", [inpatient_record()]),
        ("part_b", peer_records),
    ):
        (run_dir := tmp_path / "drop" / dataset / str(RUN_DATE)).mkdir(parents=True)
        (run_dir / "0.json").write_text(json.dumps(records))
    assert (
        run("daily", RUN_DATE, "--drop", tmp_path / "drop", "--through", "models")[0]
        == 0
    )
    assert "P7" in run("query", "provider_outliers")[1]
    assert "P7" in run("query", "provider_anomaly_scores")[1]
    assert run("query", "mart_provider_utilization")[0] == 0
    assert (
        "120 claims"
        in run(
            "sql",
            "SELECT sum(total_claims) || ' claims' FROM mart_provider_utilization",
        )[1]
    )


def test_validate_reports_schema_drift_from_previous_delivery(run, tmp_path):
    for name, record in (
        ("first", inpatient_record()),
        ("second", inpatient_record(Ward="3")),
    ):
        pq.write_table(pa.Table.from_pylist([record]), tmp_path / name)
    assert "No prior snapshot" in run("validate", "part_a", tmp_path / "first")[1]
    assert (
        "added: ward; removed: none"
        in run("validate", "part_a", tmp_path / "second")[1]
    )
    assert run("validate", "part_b", tmp_path / "first")[0] == 1


def test_failure_prints_one_line_error_and_exits_nonzero(run):
    exit_code, output = run("freshness")
    assert exit_code == 1 and output.endswith(
        "claimwright: stale sources: part_a, part_b\n"
    )
    exit_code, output = run("report")
    assert exit_code == 1 and output.endswith("stg_claims_parta has not been built\n")


def test_query_save_writes_parquet(run, spark, tmp_path):
    assert run("query", "dq_row_count", "--save", tmp_path / "saved")[0] == 0
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 2
