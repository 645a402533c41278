"""Tests for CSV ingestion against Python's ``csv`` reader. The files written here are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from claimwright.datasets import DATASET_NAMES, PART_B, get_dataset
from claimwright.plans.extract import CSV_QUARANTINE, ingest_csv
from claimwright.plans.queries import ingest_csv_files
from claimwright.sources.csv_files import CsvDeliveries
from claimwright.sources.file_drop import FileDrop
from claimwright.sources.inputs import InputFolder
from claimwright.storage.lake import Lake
from tests.builders import csv_file, make_df, to_sorted_tuples

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "Rndrng_NPI,rndrng_prvdr_type,rndrng_prvdr_state_abrvtn,HCPCS_CD,tot_srvcs,avg_mdcr_pymt_amt"


def _validate_csv_in_python(file: dict) -> tuple:
    if file["dataset"] not in DATASET_NAMES:
        return file["file_id"], "unknown_dataset", 0, 0
    buffer = io.StringIO((file["body"] or "").removeprefix(BYTE_ORDER_MARK), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    if not records:
        return file["file_id"], "empty", 0, 0
    if not set(get_dataset(file["dataset"]).required_columns) <= {
        name.lower() for name in header
    }:
        return file["file_id"], "missing_columns", 0, 0
    valid_count = sum(len(record) == len(header) for record in records)
    return file["file_id"], "accepted", valid_count, len(records) - valid_count


def test_file_validation_matches_python_csv_reader(spark, small_data):
    expected = sorted(
        map(
            _validate_csv_in_python,
            pq.read_table(f"{small_data}/csv_files.parquet").to_pylist(),
        )
    )
    assert (
        to_sorted_tuples(ingest_csv_files(spark, small_data).drop("total_volume"))
        == expected
    )


def test_special_characters_and_long_fields_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        "é",
        "\U0001f600",
    ]
    columns = rng.sample([name for name in PART_B.raw_columns if name != "year"], 15)
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in columns]
        for _ in range(200)
    ]
    records.append(['long "text", ' * 20_000] * len(columns))
    files = []
    for line_terminator, quoting in (
        ("\n", csv.QUOTE_MINIMAL),
        ("\r\n", csv.QUOTE_ALL),
    ):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            [columns, *records]
        )
        files.append(csv_file(len(files), BYTE_ORDER_MARK + buffer.getvalue()))

    parsed_df = CsvDeliveries(make_df(spark, "csv_files", files)).records(PART_B)
    expected = [
        (i, *[field or None for field in record])
        for i, record in enumerate(records)
        for _ in files
    ]
    assert to_sorted_tuples(parsed_df, "record_number", *columns) == expected


@pytest.mark.parametrize("part_lines", [1, 4])
def test_chunked_read_matches_whole_file_read_for_any_quote_position(
    spark, tmp_path, part_lines
):
    rng = random.Random(part_lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    fields = [
        "",
        "é",
        'a"b',
        '"a,b"',
        '"\n"',
        '"a\r\n\n""\n,"',
        '""',
        '"' + "long\n" * 9 + '"',
    ]
    valid_csv = "".join(
        ",".join(rng.choices(fields, k=6)) + rng.choice(["\n", "\r\n"])
        for _ in range(60)
    )
    fuzzed_csvs = ["".join(rng.choices('a,,,""\n', k=300)) for _ in range(6)]
    bodies = [
        f"{BYTE_ORDER_MARK}\n\n{HEADER}\n{text}"
        for text in [valid_csv, *fuzzed_csvs, '1,"open\n' + "1,,,,,\n" * 90, ""]
    ]
    files = [
        csv_file(day, body) | {"run_date": date(2024, 1, day)}
        for day, body in enumerate([*bodies, "a\n" * 9], 1)
    ]
    for file in files:
        (run_dir := tmp_path / "part_b" / str(file["run_date"])).mkdir(parents=True)
        (run_dir / "claims.csv").write_bytes(file["body"].encode())

    def collect_parse_results(files_df) -> list[Counter]:
        deliveries = CsvDeliveries(files_df)
        result_dfs = deliveries.records(PART_B), deliveries.refusals()
        return [
            Counter(df.drop("file_id", "received_at").collect()) for df in result_dfs
        ]

    chunks_df = FileDrop(tmp_path, InputFolder(session, tmp_path), part_lines).read(
        "csv_files"
    )
    assert collect_parse_results(chunks_df) == collect_parse_results(
        make_df(spark, "csv_files", files)
    )
    assert chunks_df.selectExpr("max(length(body))").first()[0] < 400


def test_ingest_quarantines_invalid_files_and_records_and_is_idempotent(
    spark, warehouse
):
    files = [
        csv_file(
            1,
            f"\n{HEADER}\r\n1,Eye,AA,C1,12.5,9\n\n1,Eye\n1,Eye,AA,C2,n/a,9\n1,Eye,AA,C3,5,9,surplus",
        ),
        csv_file(2, f"{HEADER}\n\n"),
        csv_file(3, None),
        csv_file(4, "rndrng_npi\n1\n"),
        csv_file(5, None, dataset="../PART_B"),
    ]
    for _ in range(2):
        report = to_sorted_tuples(
            ingest_csv(make_df(spark, "csv_files", files), warehouse)
        )
    rejections = [
        (2, "empty"),
        (3, "empty"),
        (4, "missing_columns"),
        (5, "unknown_dataset"),
    ]
    assert report == [
        (1, "accepted", 2, 2, 13),
        *[(*rejection, 0, 0, 0) for rejection in rejections],
    ]
    assert (
        to_sorted_tuples(warehouse.read(CSV_QUARANTINE), "file_id", "reason")
        == [(1, "field_count")] * 2 + rejections
    )
    ingested_rows = to_sorted_tuples(
        Lake(warehouse, "csv").read(PART_B), "hcpcs_cd", "year", "tot_benes"
    )
    assert ingested_rows == [("C1", "2024", None), ("C2", "2024", None)]
