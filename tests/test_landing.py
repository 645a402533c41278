"""Test pagination and parsing of API pulls. All response bodies, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from claimwright.datasets import PART_B
from claimwright.errors import MissingColumnsError, UnusablePullError
from claimwright.operators.frames import create_small_dataframe
from claimwright.sources import paging
from claimwright.sources.file_drop import FileDrop
from claimwright.sources.inputs import SCHEMAS, EmptyInputs
from claimwright.sources.json_pages import count_records, page_values
from claimwright.sources.landing import LandingZone
from tests.builders import (
    make_df,
    make_page_records,
    physician_record,
    pull,
    request,
    to_sorted_tuples,
)


def _make_landing_zone(spark, pulls, requests) -> LandingZone:
    return LandingZone(
        make_df(spark, "api_pulls", pulls), make_df(spark, "api_pages", requests)
    )


def test_pagination_stop_conditions(spark):
    # Page size 2, at most 3 pages. Each case is (bodies by offset, (outcome, pages_read, record_count)).
    cases = [
        ({0: make_page_records(1)}, ("complete", 1, 1)),
        ({0: make_page_records(2), 2: make_page_records(2), 4: []}, ("complete", 3, 4)),
        (
            {0: make_page_records(2), 2: make_page_records(1), 4: make_page_records(2)},
            ("complete", 2, 3),
        ),
        (
            {
                0: make_page_records(2),
                2: make_page_records(3),
                4: make_page_records(2),
                6: make_page_records(1),
            },
            ("capped", 3, 7),
        ),
        ({0: [], 2: make_page_records(2)}, ("empty", 1, 0)),
        (
            {0: make_page_records(2), 1: make_page_records(1), 4: make_page_records(1)},
            ("failed", 1, 2),
        ),
        (
            {0: make_page_records(2), 2: "<html>", 4: make_page_records(1)},
            ("failed", 1, 2),
        ),
        ({}, ("failed", 0, 0)),
    ]
    pulls = [pull(pull_id, max_pages=3) for pull_id in range(len(cases))]
    requests = [
        request(pull_id, *page)
        for pull_id, (pages, _) in enumerate(cases)
        for page in pages.items()
    ]
    outcomes = to_sorted_tuples(
        _make_landing_zone(spark, pulls, requests[::-1]).verdicts,
        "pull_id",
        "outcome",
        "pages_read",
        "record_count",
    )
    assert outcomes == [
        (pull_id, *expected) for pull_id, (_, expected) in enumerate(cases)
    ]


def test_default_size_pages_are_fully_read_with_consecutive_record_numbers(spark):
    page_size = paging.DEFAULT_PAGE_SIZE
    first_page_attempts = [
        request(1, 0, None, 429),
        request(1, 0, make_page_records(page_size)),
        request(1, 0, []),
    ]
    requests = [request(1, page_size, make_page_records(77)), *first_page_attempts]
    records_df = _make_landing_zone(
        spark, [pull(page_size=page_size)], requests
    ).read_year("part_b", 2024)
    assert to_sorted_tuples(records_df, "record_number", "hcpcs_cd") == [
        (n, f"C{n % page_size}") for n in range(page_size + 77)
    ]


def test_large_pull_stops_at_first_missing_or_short_page(any_spark):
    pulls = [pull(pull_id, page_size=1, max_pages=2**31 - 1) for pull_id in (1, 2, 3)]
    requests_with_gap = [
        request(1, offset, make_page_records(1)) for offset in range(90) if offset != 70
    ]
    requests_with_empty_page = [
        request(2, offset, make_page_records(0 if offset == 80 else 2))
        for offset in range(90)
    ]
    zone = _make_landing_zone(
        any_spark,
        pulls,
        [*requests_with_gap, *requests_with_empty_page, request(3, 0, [])],
    )
    assert to_sorted_tuples(zone.verdicts, "outcome", "record_count") == [
        ("complete", 160),
        ("empty", 0),
        ("failed", 70),
    ]
    assert to_sorted_tuples(zone.records(PART_B), "record_number") == [
        (record_number,) for record_number in range(160)
    ]


def test_read_year_raises_without_usable_records(spark):
    pulls = [pull(1, run_date=date(2022, 5, 1)), pull(2, run_date=date(2023, 5, 1))]
    zone = _make_landing_zone(
        spark, pulls, [request(1, 0, []), request(2, 0, [{"rndrng_npi": "1"}])]
    )
    with pytest.raises(UnusablePullError, match="2022"):
        zone.read_year("part_b", 2022)
    with pytest.raises(MissingColumnsError, match="hcpcs_cd"):
        zone.read_year("part_b", 2023)


def test_year_is_filled_from_run_date_only_when_null(spark):
    page = [physician_record(year=year) for year in (None, "", "FY21")]
    records_df = _make_landing_zone(
        spark, [pull(page_size=9)], [request(1, 0, page)]
    ).records(PART_B)
    assert to_sorted_tuples(records_df, "year") == [("",), ("2024",), ("FY21",)]


def test_page_values_preserves_source_formatting(spark):
    cases = {
        '[{"a": 75.50}]': "75.50",
        '[{"A": 12345678901234567890.123456789e+02}]': "12345678901234567890.123456789e+02",
        '[{"\\u0061": " \\u00e9 "}]': " é ",
        '[{"a": 1, "A": 2, "a": 3}]': "3",
        '[{"a": 1, "A": null}]': None,
        ' [ {"a": {"x": [1.0,  "]"]}} ] ': '{"x": [1.0,  "]"]}',
        '[{"a": true}]': "true",
        '[{"b": {"a": 1}}]': None,
        '[{"a": "\\ud800"}]': "\N{REPLACEMENT CHARACTER}",
    }
    bodies_df = create_small_dataframe(
        spark, [(body,) for body in cases], "body string"
    )
    assert (
        dict(
            to_sorted_tuples(bodies_df.select("body", page_values("body", ["a"])[0][0]))
        )
        == cases
    )


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "{}",
        "[1]",
        "[{}, null]",
        "[{}] x",
        '[{"a": 1}',
        '[{"a": NaN}]',
        "[{'a': 1}]",
    ],
)
def test_count_records_returns_none_unless_body_is_json_array_of_objects(body):
    assert count_records(body) is None


def test_truncated_utf8_body_returns_null_without_failing_job(spark):
    truncated_df = spark.range(1).selectExpr(
        """concat('[{"a": "', string(X'C3')) AS body"""
    )
    assert to_sorted_tuples(truncated_df.select(page_values("body", ["a"]))) == [
        (None,)
    ]


def test_file_drop_exposes_files_as_landing_tables(spark, tmp_path):
    run_dir = tmp_path / "part_b" / "2024-03-01"
    run_dir.mkdir(parents=True)
    (run_dir / "0.json").write_text(json.dumps(make_page_records(2)))
    (run_dir / "2.json").write_text(
        json.dumps([physician_record(code="é")], ensure_ascii=False), encoding="utf-8"
    )
    (run_dir / "late.csv").write_text("a,b\n1,2\n")
    file_drop = FileDrop(tmp_path, EmptyInputs(spark))

    for table in SCHEMAS:
        assert (
            file_drop.read(table).drop("delivered_pages").dtypes
            == EmptyInputs(spark).read(table).dtypes
        )
    assert to_sorted_tuples(
        LandingZone.of(file_drop).records(PART_B), "record_number", "hcpcs_cd"
    ) == [(0, "C0"), (1, "C1"), (2, "é")]
    assert to_sorted_tuples(
        file_drop.read("csv_files"), "dataset", "run_date", "body"
    ) == [("part_b", date(2024, 3, 1), "a,b\n1,2\n")]


def test_file_drop_is_fully_ingested_or_rejected_for_any_page_size_and_count(
    spark, tmp_path
):
    # Each case is (record counts by offset, (status, record_count)).
    cases = [
        ({0: 1000, 1000: 1000, 2000: 1000}, ("accepted", 3000)),
        (dict.fromkeys(range(510), 1), ("accepted", 510)),
        ({0: 6000}, ("accepted", 6000)),
        ({0: 2, 2: 1, 4: 2}, ("unread_pages", 3)),
        ({0: 2, 4: 2, 6: 2}, ("unread_pages", 2)),
        ({0: 2, 2: 2, 6: 2}, ("failed", 4)),
    ]
    for day, (pages, _) in enumerate(cases, 1):
        (run_dir := tmp_path / "part_b" / str(date(2024, 3, day))).mkdir(parents=True)
        for offset, count in pages.items():
            (run_dir / f"{offset}.json").write_text(
                json.dumps(make_page_records(count))
            )
    zone = LandingZone.of(FileDrop(tmp_path, EmptyInputs(spark)))
    results = to_sorted_tuples(zone.verdicts, "run_date", "status", "record_count")
    assert [result[1:] for result in results] == [expected for _, expected in cases]
    assert zone.records(PART_B).count() == 3000 + 510 + 6000
