"""Builders for small test input tables. All providers and claims are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import PART_A, PART_B
from claimwright.models.staging import stage_claims
from claimwright.sources.inputs import SCHEMAS

RUN_DATE = date(2024, 3, 1)
STARTED_AT = datetime(2024, 3, 1, 6, tzinfo=UTC)
VALID_NPI = "1234567893"
STATES = [
    {"state_code": "AA", "state_name": "Alder", "region_name": "North"},
    {"state_code": "BB", "state_name": "Birch", "region_name": "North"},
    {"state_code": "CC", "state_name": "Cedar", "region_name": "South"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def physician_record(
    npi=VALID_NPI, code="C1", year="2022", services="10", payment="50.00", **overrides
) -> dict:
    """Build a physician record in the source format; ``overrides`` sets other raw columns."""
    values = [
        npi,
        "Ashby",
        "Cardiology",
        "AA",
        "Alton",
        code,
        "Visit",
        "N",
        "5",
        services,
        "8",
    ]
    return (
        dict(
            zip(
                PART_B.raw_columns,
                [*values, "60.00", "120.00", payment, "48.00", year],
                strict=True,
            )
        )
        | overrides
    )


def inpatient_record(
    ccn="H1", drg="039", year="2022", discharges="12", payment="9000.00", **overrides
) -> dict:
    values = [
        ccn,
        "Alton General",
        "AA",
        drg,
        "Stay",
        discharges,
        "30000.00",
        "10000.00",
        payment,
        year,
    ]
    return dict(zip(PART_A.raw_columns, values, strict=True)) | overrides


def raw_physician_row(*args, **overrides) -> dict:
    """Build a row of the raw physician table."""
    return {"run_date": RUN_DATE, "loaded_at": STARTED_AT} | physician_record(
        *args, **overrides
    )


def raw_inpatient_row(*args, **overrides) -> dict:
    """Build a row of the raw inpatient table."""
    return {"run_date": RUN_DATE, "loaded_at": STARTED_AT} | inpatient_record(
        *args, **overrides
    )


def pull(
    pull_id=1,
    dataset="part_b",
    page_size=2,
    max_pages=500,
    run_date=RUN_DATE,
    started_at=STARTED_AT,
) -> dict:
    return {
        "pull_id": pull_id,
        "dataset": dataset,
        "run_date": run_date,
        "started_at": started_at,
        "page_size": page_size,
        "max_pages": max_pages,
    }


def request(
    pull_id: int,
    page_offset: int,
    body: list | str | None,
    http_status: int | None = 200,
    **overrides,
) -> dict:
    """Build a request log row; ``request_id`` defaults to the row number when the table is built."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    fields = {
        "pull_id": pull_id,
        "page_offset": page_offset,
        "http_status": http_status,
        "body": body_text,
    }
    return {"attempt": 1, "fetched_at": STARTED_AT} | fields | overrides


def csv_file(
    file_id: int, body: str | None, dataset="part_b", run_date=RUN_DATE
) -> dict:
    return {
        "file_id": file_id,
        "dataset": dataset,
        "run_date": run_date,
        "landed_at": STARTED_AT,
        "body": body,
    }


def make_page_records(count: int) -> list[dict]:
    return [physician_record(code=f"C{i}") for i in range(count)]


def make_valid_tables() -> dict[str, list[dict]]:
    """Build landing zone tables for one run with three physician records and one inpatient record, all valid."""
    records = make_page_records(3)
    return {
        "api_pulls": [pull(1, "part_b"), pull(2, "part_a")],
        "api_pages": [
            request(1, 0, records[:2]),
            request(1, 2, records[2:]),
            request(2, 0, [inpatient_record()]),
        ],
    }


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in fields})
    return pa.Table.from_pylist(
        [{"request_id": row_number} | row for row_number, row in enumerate(rows, 1)],
        schema,
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def staged_physicians(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_claims(make_df(spark, "claims_part_b", rows), PART_B)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``state_codes``, which gets ``STATES``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        rows = tables.get(table_name, STATES if table_name == "state_codes" else [])
        pq.write_table(
            arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_parquet_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to detect which files a job rewrote."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*.parquet")
    }
