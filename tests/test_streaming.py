"""Streams must not lose or duplicate records, regardless of micro-batch boundaries. The small inputs are synthetic."""

import os
import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimwright.datasets import PART_B
from claimwright.errors import ClaimsError
from claimwright.models.staging import read_staged
from claimwright.session import run_concurrently
from claimwright.sources.inputs import InputFolder
from claimwright.storage.tables import Warehouse
from claimwright.streaming import claims, pages, queries
from claimwright.streaming.job import StreamJob, read_feed_stream
from claimwright.streaming.replay import replay
from tests.builders import (
    arrow_table,
    get_parquet_mtimes,
    make_df,
    make_page_records,
    raw_physician_row,
    pull,
    request,
    to_sorted_tuples,
    write_inputs,
)
from tests.comparing import assert_same_rows, expected_rows


def _deliver_out_of_order(data_dir: str, table: str, inbox: Path) -> None:
    """Split a table into two inbox files so that page responses and claim versions can arrive out of order."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    (inbox / table).mkdir()
    for offset in (1, 0):
        pq.write_table(
            rows.take(list(range(offset, len(rows), 2))),
            inbox / table / f"{offset}.parquet",
        )


def _crash_and_restart(job: StreamJob, inbox: Path) -> None:
    """Crash after the second batch is written but before Spark commits it, then restart to reprocess it."""
    original_write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("crashed on purpose")

    feed_streams = [
        read_feed_stream(job.spark, str(inbox / feed), feed, files_per_batch=1)
        for feed in job.feeds
    ]
    job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        job.start(*feed_streams).awaitTermination()
    job.write_batch = original_write_batch
    job.start(*feed_streams).awaitTermination()


def test_batch_reprocessed_after_crash_is_applied_exactly_once(
    spark, awkward_data, tmp_path
):
    for table in ("api_pages", "claims_part_a", "claims_part_b"):
        _deliver_out_of_order(awkward_data, table, tmp_path)
    warehouse = Warehouse(spark)
    inputs = InputFolder(spark, awkward_data)
    history_df = read_staged(spark, awkward_data, PART_B)
    jobs = {
        "stream_page_ingest": pages.PageIngest(warehouse, inputs.read("api_pulls")),
        "stream_pull_tracking": pages.PullTracker(warehouse, inputs.read("api_pulls")),
        "stream_staging_partb": claims.PhysicianStaging(warehouse),
        "stream_upsert_parta": claims.InpatientUpsert(warehouse),
        "stream_provider_totals": claims.ProviderTotals(warehouse),
        "stream_load_monitor": claims.LoadMonitor(warehouse),
        "stream_outlier_alerts": claims.OutlierAlerts(warehouse).store_benchmarks(
            history_df
        ),
    }
    run_concurrently(
        spark, [partial(_crash_and_restart, job, tmp_path) for job in jobs.values()]
    )

    for name, job in jobs.items():
        assert_same_rows(job.result(), expected_rows(name, awkward_data))
    expected_rejects = expected_rows("staging_rejects", awkward_data)
    assert_same_rows(
        jobs["stream_staging_partb"]
        .quarantine.read()
        .select(*expected_rejects.column_names),
        expected_rejects,
    )


def test_late_arriving_earlier_response_replaces_ingested_page(spark, warehouse):
    job = pages.PageIngest(warehouse, make_df(spark, "api_pulls", [pull()]))
    # Each response's request ID and body, then the request IDs expected in the output and quarantine afterwards.
    responses = [
        (30, make_page_records(3), [30, 30, 30], []),
        (20, "<html>", [], [20]),
        (25, make_page_records(2), [], [20]),
        (10, make_page_records(1), [10], []),
    ]
    for batch_id, (request_id, body, ingested_ids, quarantined_ids) in enumerate(
        responses
    ):
        job.write_batch(
            make_df(spark, "api_pages", [request(1, 0, body, request_id=request_id)]),
            batch_id,
        )
        assert [row.request_id for row in job.result().collect()] == ingested_ids
        assert [
            row.request_id for row in job.quarantine.read().collect()
        ] == quarantined_ids


def test_pull_waits_until_missing_page_arrives(spark, warehouse):
    job = pages.PullTracker(warehouse, make_df(spark, "api_pulls", [pull(1), pull(2)]))
    job.write_batch(
        make_df(
            spark,
            "api_pages",
            [request(1, 0, make_page_records(2)), request(1, 4, make_page_records(1))],
        ),
        0,
    )
    assert to_sorted_tuples(job.result(), "outcome", "record_count") == [("waiting", 2)]
    job.write_batch(
        make_df(
            spark, "api_pages", [request(1, 2, make_page_records(2), request_id=9)]
        ),
        1,
    )
    assert to_sorted_tuples(job.result(), "outcome", "record_count") == [
        ("complete", 5)
    ]


def test_new_file_with_old_mtime_is_still_read(spark, warehouse, tmp_path):
    job = claims.PhysicianStaging(warehouse)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, mtime in (
        ("recent.parquet", 1_700_000_000),
        ("restored.parquet", 1_400_000_000),
    ):
        pq.write_table(
            arrow_table("claims_part_b", [raw_physician_row()]), inbox / name
        )
        os.utime(inbox / name, (mtime, mtime))
        job.start(
            read_feed_stream(spark, str(inbox), "claims_part_b")
        ).awaitTermination()
    assert job.result().count() == 2


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, warehouse, tmp_path):
    inputs = InputFolder(spark, tmp_path / "inputs")
    inputs.append(
        "claims_part_b",
        make_df(spark, "claims_part_b", [raw_physician_row()] * 6)
        .coalesce(1)
        .repartition(3),
    )
    job = claims.PhysicianStaging(warehouse)
    assert replay(job, inputs).count() == 6
    assert to_sorted_tuples(job.staged.read().select("batch_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]

    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert not any(path.startswith("stream_inbox") for path in mtimes_before)
    assert replay(job, inputs).count() == 6
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_every_stream_ingests_files_added_between_runs(spark, awkward_data, tmp_path):
    data_dir = tmp_path / "inputs"
    output_dir = Warehouse(spark).root
    feeds = [
        f"{table}.parquet" for table in ("api_pages", "claims_part_a", "claims_part_b")
    ]
    shutil.copytree(awkward_data, data_dir, ignore=shutil.ignore_patterns(*feeds))
    stream_queries = {
        name: query
        for name, query in vars(queries).items()
        if name.startswith("stream_")
    }
    for file_index in range(3):
        for feed in feeds:
            rows = pq.read_table(f"{awkward_data}/{feed}")
            (data_dir / feed).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(list(range(file_index, len(rows), 3))),
                data_dir / feed / f"{file_index}.parquet",
            )
        runs = [
            partial(query, spark, str(data_dir), output_dir)
            for query in stream_queries.values()
        ]
        results = dict(zip(stream_queries, run_concurrently(spark, runs)))
        # Alerts reflect the benchmarks in effect when they were raised, so the reference SQL cannot reproduce them later.
        for name in results.keys() - {"stream_outlier_alerts"}:
            assert_same_rows(results[name], expected_rows(name, data_dir))
    alerts_df = Warehouse(spark, output_dir).read("outlier_alerts")
    assert len(stream_queries) == 7 and to_sorted_tuples(
        alerts_df.select("batch_id").distinct()
    ) == [(0,), (1,), (2,)]


def test_replay_raises_when_already_replayed_single_file_is_replaced(
    spark, warehouse, tmp_path
):
    job = claims.PhysicianStaging(warehouse)
    replay(
        job,
        InputFolder(
            spark,
            write_inputs(tmp_path / "inputs", claims_part_b=[raw_physician_row()]),
        ),
    )
    with pytest.raises(ClaimsError, match="exchanged"):
        replay(
            job,
            InputFolder(
                spark,
                write_inputs(
                    tmp_path / "inputs", claims_part_b=[raw_physician_row()] * 2
                ),
            ),
        )


def test_restated_claim_lowers_total_without_rewriting_existing_files(spark, warehouse):
    job = claims.ProviderTotals(warehouse)
    job.write_batch(
        job.transform(
            make_df(
                spark, "claims_part_b", [raw_physician_row("A"), raw_physician_row("B")]
            )
        ),
        0,
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    restated_row = raw_physician_row("A", services="3", run_date=date(2024, 4, 1))
    job.write_batch(job.transform(make_df(spark, "claims_part_b", [restated_row])), 1)
    new_files = get_parquet_mtimes(warehouse.root).items() - mtimes_before.items()
    assert mtimes_before.items() < get_parquet_mtimes(warehouse.root).items()
    assert [
        pq.read_metadata(f"{warehouse.root}/{path}").num_rows for path, _ in new_files
    ] == [1, 1]
    assert to_sorted_tuples(job.result(), "provider_npi", "total_services") == [
        ("A", 3),
        ("B", 10),
    ]
