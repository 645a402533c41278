"""Tests for paginated API fetching. All URLs and responses are synthetic, and no network requests are made."""

import io
import urllib.request
from collections import defaultdict
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from claimwright.datasets import PART_B
from claimwright.plans.fetch import fetch_runs
from claimwright.sources.inputs import InputFolder
from claimwright.sources.landing import LandingZone
from claimwright.sources.queries import fetch_source_pages
from claimwright.sources.web import WebService, request_with_retries, fetch_pages
from tests.builders import (
    RUN_DATE,
    make_df,
    make_page_records,
    pull,
    request,
    to_sorted_tuples,
    write_inputs,
)
from tests.fake_service import FakeService

PAGE = {"dataset": "part_b", "year": 2021, "page_size": 40, "page_offset": 80}


class FakeResponse(io.BytesIO):
    status = 200


def _make_http_error(status: int, retry_after: str | None = None) -> HTTPError:
    return HTTPError(
        "", status, "", {"Retry-After": retry_after} if retry_after else {}, None
    )


@pytest.fixture
def ask(monkeypatch):
    """Provide a helper that requests a page against a sequence of mocked outcomes and returns (statuses, waits, URLs)."""

    def request_page(*outcomes):
        waits = []
        urls = []
        remaining_outcomes = iter(outcomes)

        def fake_urlopen(http_request, timeout):
            urls.append(http_request.full_url)
            if isinstance(outcome := next(remaining_outcomes), Exception):
                raise outcome
            return FakeResponse(outcome)

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        monkeypatch.setattr(
            WebService, "wait", lambda _, seconds: waits.append(seconds)
        )
        service = WebService({"part_b": "https://claims.example/physicians"})
        return (
            [response.status for _, response in request_with_retries(service, PAGE)],
            waits,
            urls,
        )

    return request_page


def test_request_url_includes_year_size_and_offset(ask):
    _, _, (url,) = ask(b"[]")
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "filter[year]": "2021",
        "size": "40",
        "offset": "80",
    }


def test_timeouts_retry_with_backoff_up_to_five_attempts(ask):
    assert ask(*[TimeoutError()] * 9)[:2] == ([None] * 5, [4, 4, 4, 8])


def test_rate_limit_retries_respect_retry_after_header(ask):
    assert ask(_make_http_error(429, "90"), _make_http_error(429), b"[]")[:2] == (
        [429, 429, 200],
        [94, 34],
    )


def test_server_error_and_invalid_retry_after_are_not_retried(ask):
    assert ask(_make_http_error(500), b"[]")[:2] == ([500], [])
    assert ask(_make_http_error(429, "1.5"), b"[]")[:2] == ([429], [])


def test_recorded_responses_follow_same_retry_policy(
    spark, warehouse, tmp_path, caplog
):
    statuses = {
        1: [429, 429, None, 200],
        2: [429, 200],
        3: [503, 200],
        4: [429] * 6,
        5: [200],
    }
    requests = [
        request(pull_id, 0, make_page_records(2), status)
        for pull_id in statuses
        for status in statuses[pull_id]
    ]
    retry_headers = [
        {"request_id": request_id, "retry_after": value}
        for request_id, value in {1: " 090 ", 5: "1.5", 7: "9"}.items()
    ]
    pulls = [*map(pull, range(1, 5)), pull(5, "PART_B")]
    data_dir = write_inputs(
        tmp_path / "inputs",
        api_pulls=pulls,
        api_pages=requests,
        retry_headers=retry_headers,
    )
    attempts = defaultdict(list)
    for row in sorted(fetch_source_pages(spark, data_dir, warehouse.root).collect()):
        attempts[row.pull_id, row.page_offset].append(
            (row.request_id, row.result, row.wait_seconds)
        )
    assert attempts == {
        (1, 0): [
            (1, "retry", 94),
            (2, "retry", 34),
            (3, "retry", 4),
            (4, "fetched", 0),
        ],
        (1, 2): [*[(None, "retry", 4)] * 3, (None, "retry", 8), (None, "exhausted", 0)],
        (2, 0): [(5, "error", 0)],
        (3, 0): [(7, "error", 0)],
        (4, 0): [
            (9, "retry", 34),
            (10, "retry", 34),
            (11, "retry", 34),
            (12, "retry", 38),
            (13, "exhausted", 30),
        ],
    }
    assert to_sorted_tuples(warehouse.read("fetched_pages"), "request_id") == [(4,)]
    assert "4 pulls ended failed" in caplog.text


def test_long_pull_fetches_all_pages_up_to_max_pages_with_limited_overfetch(spark):
    pulls_df = make_df(
        spark,
        "api_pulls",
        [pull(1, page_size=1, max_pages=60), pull(2, page_size=1, max_pages=11)],
    )
    requests_df = fetch_pages(pulls_df, FakeService({"part_b": make_page_records(35)}))
    fetched_pages = to_sorted_tuples(
        requests_df.where("http_status = 200"), "pull_id", "page_offset"
    )
    assert fetched_pages == [
        *[(1, offset) for offset in (*range(36), 40, 48, 56)],
        *[(2, offset) for offset in range(11)],
    ]
    assert requests_df.select("request_id").distinct().count() == 2 * len(fetched_pages)


def test_fetch_runs_round_trips_source_records(spark, tmp_path, caplog):
    landing = InputFolder(spark, tmp_path)
    service = FakeService({"part_b": make_page_records(9), "part_a": []})
    first_run_df = fetch_runs(landing, service, [RUN_DATE], page_size=2, connections=2)
    assert to_sorted_tuples(first_run_df, "pull_id", "outcome", "status") == [
        (1, "complete", "accepted"),
        (2, "empty", "empty"),
    ]
    second_run_df = fetch_runs(
        landing,
        FakeService({"part_b": make_page_records(9)}),
        [RUN_DATE],
        page_size=2,
        max_pages=1,
    )
    assert to_sorted_tuples(second_run_df, "pull_id", "outcome") == [(3, "capped")]
    assert "1 pulls stopped at their page cap" in caplog.text

    records = to_sorted_tuples(
        LandingZone.of(landing).records(PART_B), "pull_id", "record_number", "hcpcs_cd"
    )
    assert records == [
        (pull_id, n, f"C{n}")
        for pull_id, count in ((1, 9), (3, 2))
        for n in range(count)
    ]
    request_ids = to_sorted_tuples(landing.read("api_pages"), "request_id")
    assert len(set(request_ids)) == len(request_ids)
