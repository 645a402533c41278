"""Synthetic test inputs with edge-case rows, skewed keys and deliberately corrupted data."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from claimwright.datasets import PART_B
from tests.builders import (
    VALID_NPI,
    inpatient_record,
    physician_record,
    pull,
    request,
    write_inputs,
)

RUN_DATES = [
    date(2013, 12, 31),
    date(2023, 5, 1),
    date(2024, 3, 10),
    date(2024, 11, 3),
    date(2024, 12, 31),
]

_EDGE_CASE_COUNTS = [
    None,
    "",
    " 7 ",
    "12.5",
    "0.4",
    "0",
    "-3",
    "1e2",
    "1,204",
    "n/a",
    "3000000000",
    "\t5",
    "٣",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "NaN",
    "$5",
    "0",
    "-0.004",
    "-1.00",
    "10.005",
    "6.237e+01",
    ".5",
    "1000000.01",
    "1e30",
]
_EDGE_CASE_YEARS = [None, "2012", "2999", "2021.0", "FY21", " 2020 "]
_NPIS = [f"80000000{number:02d}" for number in range(30)] + [
    None,
    "",
    " ",
    "123",
    VALID_NPI + "\t",
    "1234567894",
]
_STATES = ["AA", "AA", "BB", "CC", " AA ", "aa", "ZZ", "", None]


def _maybe_inject_edge_case(
    rng: random.Random, default: str, edge_cases: list
) -> str | None:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_physician_record(rng: random.Random) -> dict:
    """Generate a physician record. One NPI and one code each get a third of the rows; one specialty has a flat fee."""
    npi = VALID_NPI if rng.random() < 1 / 3 else rng.choice(_NPIS)
    provider_rng = random.Random(str(npi))
    specialty = provider_rng.choice(
        ["Cardiology"] * 6 + ["Flat Fee", "Flat Fee", "cardiology", None]
    )
    multiplier = provider_rng.choice([1, 1, 1, 1, 1, 1, 1, 9])
    payment = (
        "33.33"
        if specialty == "Flat Fee"
        else f"{rng.uniform(20, 60) * multiplier:.2f}"
    )
    return physician_record(
        npi,
        (
            "HOT"
            if rng.random() < 1 / 3
            else _maybe_inject_edge_case(
                rng, f"C{rng.randrange(24)}", [None, "", "hot", " C1"]
            )
        ),
        _maybe_inject_edge_case(
            rng, rng.choice(["2019", "2020", "2021", "2023", "2024"]), _EDGE_CASE_YEARS
        ),
        _maybe_inject_edge_case(
            rng, str(rng.randint(1, 40) * multiplier), _EDGE_CASE_COUNTS
        ),
        (
            payment
            if specialty == "Flat Fee"
            else _maybe_inject_edge_case(rng, payment, _EDGE_CASE_AMOUNTS)
        ),
        rndrng_prvdr_last_org_name=_maybe_inject_edge_case(
            rng, "Ashby", [None, "Åshby", "\U0001d400shby", "Ａshby"]
        ),
        rndrng_prvdr_type=specialty,
        rndrng_prvdr_state_abrvtn=(
            provider_rng.choice(_STATES) if rng.random() < 0.98 else rng.choice(_STATES)
        ),
        rndrng_prvdr_city=rng.choice(["Alton", "Brook", None]),
        hcpcs_desc=rng.choice(["Visit", "visit", 'Long "visit",\nrepeated', None]),
        hcpcs_drug_ind=_maybe_inject_edge_case(rng, "N", ["Y", "y", "", None]),
        tot_benes=_maybe_inject_edge_case(
            rng, str(rng.randrange(9)), _EDGE_CASE_COUNTS
        ),
        avg_mdcr_alowd_amt=provider_rng.choice(
            [
                None,
                "0",
                *[_maybe_inject_edge_case(rng, "55.00", _EDGE_CASE_AMOUNTS)] * 6,
            ]
        ),
        avg_submtd_chrg=_maybe_inject_edge_case(
            rng,
            rng.choice(["110.00"] * 6 + ["220.00", "220.01", "900"]),
            _EDGE_CASE_AMOUNTS,
        ),
        avg_mdcr_stdzd_amt=_maybe_inject_edge_case(rng, "41.10", _EDGE_CASE_AMOUNTS),
    )


def _generate_inpatient_record(rng: random.Random) -> dict:
    return inpatient_record(
        rng.choice(["H1", "H1", "H1", "H2", "H3", " H3", "H4", "", None]),
        rng.choice(["039", "039", "39", "470", "871", None]),
        _maybe_inject_edge_case(
            rng, rng.choice(["2020", "2021", "2022"]), _EDGE_CASE_YEARS
        ),
        _maybe_inject_edge_case(rng, str(rng.randint(1, 9)), _EDGE_CASE_COUNTS),
        _maybe_inject_edge_case(
            rng,
            rng.choice(["1000.00", "100", f"{rng.uniform(900, 9000):.3f}"]),
            _EDGE_CASE_AMOUNTS,
        ),
        rndrng_prvdr_state_abrvtn=rng.choice(_STATES),
        avg_submtd_cvrd_chrg=_maybe_inject_edge_case(rng, "30000", _EDGE_CASE_AMOUNTS),
        avg_ttl_pymt_amt=_maybe_inject_edge_case(rng, "9500.50", _EDGE_CASE_AMOUNTS),
    )


def _generate_raw_rows(rng: random.Random, records: list[dict]) -> list[dict]:
    """Build raw rows with near-midnight loads, loads up to a year late, and one heavily duplicated row."""
    rows = []
    for record in records:
        run_date = rng.choice([date(2022, 1, 1), *RUN_DATES[1:3]])
        delay = timedelta(
            days=rng.choice([0, 0, 1, 240]), hours=rng.choice([0, 6, 23.99])
        )
        rows.append(
            record
            | {
                "run_date": run_date,
                "loaded_at": datetime.combine(run_date, time(), UTC) + delay,
            }
        )
    return rows + rng.sample(rows, 20) + rows[:1] * 30


def _apply_schema_drift(
    rng: random.Random, records: list[dict], drift: str | None
) -> list[dict]:
    drifted_records = []
    for record in records:
        record = {key: value for key, value in record.items() if key != drift}
        if drift == "numbers":
            record = {
                key: 12.5 if key.startswith("tot_") else value
                for key, value in record.items()
            }
        if drift == "extras":
            record["Note"] = rng.choice([None, True, [1], {"year": "1999"}, "text"])
        drifted_records.append(
            {key.upper(): value for key, value in record.items()}
            if drift == "upper"
            else record
        )
    return drifted_records


def _generate_landing_zone(rng: random.Random) -> tuple[list[dict], list[dict]]:
    pulls, requests = [], []
    for pull_id in range(1, 121):
        dataset = rng.choice(["part_b"] * 8 + ["part_a"] * 6 + ["PART_B", "part_d"])
        run_date = rng.choice(RUN_DATES)
        page_size = rng.choice([2] * 8 + [3, 3, 3, 50, 50, 0, -2])
        started_at = datetime.combine(run_date, time(9), UTC) + timedelta(
            seconds=rng.randrange(8) / 2
        )
        pulls.append(
            pull(
                pull_id,
                dataset,
                page_size,
                rng.choice([500] * 9 + [2, 2, 0]),
                run_date,
                started_at,
            )
        )

        drift = rng.choice(
            [None] * 5
            + ["upper", "numbers", "extras", "year", "hcpcs_desc", "avg_mdcr_pymt_amt"]
        )
        effective_page_size = max(page_size, 1)
        num_pages = rng.choice([0, 1, 1, 1, 2, 3, 4])
        for page_index in range(num_pages):
            num_records = (
                rng.randrange(min(effective_page_size, 9))
                if page_index == num_pages - 1
                else effective_page_size + rng.choice([0] * 8 + [1, -1])
            )
            records = [
                (
                    _generate_inpatient_record(rng)
                    if dataset == "part_a"
                    else _generate_physician_record(rng)
                )
                for _ in range(num_records)
            ]
            body = json.dumps(
                _apply_schema_drift(rng, records, drift), indent=rng.choice([None, 1])
            )
            malformed_body = rng.choice(
                [None, "", body[:-3], body + " x", "<html>", "{}", "[1]", "[null]"]
            )
            responses = rng.choices(
                [
                    [(200, body)],
                    [(None, None), (429, "{}"), (200, body)],
                    [(200, body), (200, "[]")],
                ]
                + [
                    [(200, malformed_body), (200, body)],
                    [(429, None)] * 5,
                    [(503, "")],
                    [],
                ],
                weights=[24, 3, 3, 2, 1, 1, 1],
            )[0]
            for attempt, (status, response_body) in enumerate(responses, 1):
                fetched_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
                    minutes=rng.randrange(1000)
                )
                requests.append(
                    request(
                        pull_id,
                        page_index * effective_page_size,
                        response_body,
                        status,
                        attempt=attempt,
                        fetched_at=fetched_at,
                    )
                )
    orphan_requests = [
        request(999, 0, [{}]),
        request(1, 1, [{}]),
        request(2, -2, []),
        request(3, 5000, [{}, {}]),
    ]
    return pulls, requests + orphan_requests


def _generate_snapshots(rng: random.Random) -> list[dict]:
    column_lists = [
        None,
        [],
        PART_B.raw_columns,
        PART_B.raw_columns[::-1],
        ["YEAR", "year", None, "old"],
        ["note", "year"],
    ]
    rows = []
    for dataset in ("part_a", "part_b", "PART_B"):
        for run_date in RUN_DATES[1:]:
            for offset_seconds in (-86_400, -61, 1, 2):
                captured_at = datetime.combine(run_date, time(9), UTC) + timedelta(
                    seconds=offset_seconds
                )
                file_name = f"{dataset}_schema_{captured_at:%Y%m%d_%H%M%S}.json"
                column_names = rng.choice(column_lists)
                rows.append(
                    {
                        "file_name": file_name,
                        "dataset": dataset,
                        "captured_at": captured_at,
                        "column_names": column_names,
                    }
                )
    # Add a snapshot whose file name timestamp does not match captured_at.
    return [*rows, rows[9] | {"file_name": "part_a_schema_20241104_000000.json"}]


def _build_specs() -> list[dict]:
    specs = [
        ("part_b", date(2014, 1, 1), "tot_srvcs", "integer"),
        ("part_b", date(2014, 1, 1), "year", "integer"),
        ("part_b", date(2014, 1, 1), "retired", "integer"),
        ("part_b", date(2024, 3, 10), "tot_srvcs", "decimal"),
        ("part_b", date(2024, 3, 10), "hcpcs_desc", "decimal"),
        ("part_b", date(2024, 12, 1), "hcpcs_cd", "text"),
        ("part_a", date(2020, 1, 1), "avg_mdcr_pymt_amt", "decimal"),
    ]
    columns = ["spec_id", "dataset", "valid_from", "column_name", "value_type"]
    return [
        dict(zip(columns, (spec_id, *spec), strict=True))
        for spec_id, spec in enumerate(specs)
    ]


def _generate_stay(rng: random.Random, stay_id: int) -> dict:
    """Generate a stay. One patient gets a third of the rows; dates repeat, overlap and fall on window boundaries."""
    admitted_on = date(2021, 1, 1) + timedelta(
        rng.choice([0, 1, 30, 31, 33, 365, 366, 368, 700, 725, 730])
    )
    return {
        "stay_id": stay_id,
        "patient_id": 0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, 70)]),
        "provider_ccn": rng.choice(["H1", " H1 ", "h1", "H2", "", None]),
        "attending_npi": rng.choice([VALID_NPI, *_NPIS]),
        "drg_code": rng.choice(["039", " 470", None]),
        "admitted_on": _maybe_inject_edge_case(rng, admitted_on, [None]),
        "discharged_on": _maybe_inject_edge_case(
            rng, admitted_on + timedelta(rng.choice([-1, 0, 0, 1, 3, 3])), [None]
        ),
        "age": rng.choice([70, 85, -1, 999, None]),
    }


def write_edge_case_inputs(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    pulls, requests = _generate_landing_zone(rng)
    return write_inputs(
        data_dir,
        claims_part_b=_generate_raw_rows(
            rng, [_generate_physician_record(rng) for _ in range(1500)]
        ),
        claims_part_a=_generate_raw_rows(
            rng, [_generate_inpatient_record(rng) for _ in range(300)]
        ),
        api_pulls=pulls,
        api_pages=requests,
        schema_snapshots=_generate_snapshots(rng),
        column_specs=_build_specs(),
        patient_stays=[_generate_stay(rng, stay_id) for stay_id in range(400, 0, -1)],
    )
