"""The command line. A command exits with 1 if its job fails, so that a scheduler can act on it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import DATASET_NAMES, PART_B
from claimwright.errors import ClaimsError, UnusablePullError
from claimwright.models.catalog import LAYERS, MODELS
from claimwright.models.staging import stage_claims
from claimwright.plans import extract, load
from claimwright.plans.build import StoredModels
from claimwright.plans.daily import STAGES, DailyRun
from claimwright.plans.fetch import fetch_runs
from claimwright.plans.incremental import refresh_features
from claimwright.plans.publish import NamedTables
from claimwright.plans.report import write_profile_report
from claimwright.plans.review import review_providers
from claimwright.quality.checks import MIN_STAGED_ROWS
from claimwright.quality.freshness import (
    FRESHNESS_LIMIT_HOURS,
    freshness,
    require_fresh,
)
from claimwright.quality.suite import require_passed, run_tests, standard_tests
from claimwright.registry import discover_queries
from claimwright.schemas import guard
from claimwright.session import create_session
from claimwright.sources.file_drop import FileDrop
from claimwright.sources.inputs import InputFolder, LoadedInputs, Tables
from claimwright.sources.landing import LandingZone
from claimwright.sources.paging import DEFAULT_MAX_PAGES, DEFAULT_PAGE_SIZE
from claimwright.sources.web import DEFAULT_CONNECTIONS, WebService
from claimwright.storage.lake import CHANNELS, Lake
from claimwright.storage.tables import Warehouse
from claimwright.streaming.claims import (
    InpatientUpsert,
    LoadMonitor,
    OutlierAlerts,
    PhysicianStaging,
    ProviderTotals,
)
from claimwright.streaming.job import StreamJob, read_feed_stream
from claimwright.streaming.pages import PageIngest, PullTracker

type AddOption = Callable[..., argparse.Action]

_CLAIM_STREAMS = {
    job.name: job
    for job in (PhysicianStaging, InpatientUpsert, ProviderTotals, LoadMonitor)
}
_PAGE_STREAMS = {job.name: job for job in (PageIngest, PullTracker)}

# Page bodies and CSV files run to megabytes, so Parquet's usual batch of 4,096 rows would not fit in memory.
_COMMANDS_READING_BODIES = ("daily", "backfill", "extract", "stream", "query")
_LARGE_VALUE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


class Commands:
    """One method per command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.folder = InputFolder(spark, options.data)
        self.inputs: Tables = self.folder
        if getattr(options, "drop", None):
            self.inputs = FileDrop(options.drop, self.folder)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _stored(self) -> StoredModels:
        return StoredModels(self._warehouse(), self.inputs)

    def _show(self, rows: DataFrame) -> DataFrame:
        rows.show(self.options.rows, truncate=60)
        return rows

    def init(self) -> None:
        """Create empty raw tables. Without this they start as those of the data folder."""
        load.create_raw_tables(self._warehouse())

    def fetch(self) -> None:
        """Fetch the year of each run date from the web service into the data folder."""
        options = self.options
        service = WebService(dict(self.options.url))
        pulls = fetch_runs(
            self.folder,
            service,
            options.dates,
            options.page_size,
            options.max_pages,
            options.connections,
        )
        if not self._show(pulls).where("status <> 'accepted'").isEmpty():
            raise UnusablePullError("not every pull was accepted")

    def daily(self) -> None:
        """Extract, load, build, test and check freshness for one run date, resuming where it stopped."""
        run = DailyRun(
            self.inputs,
            self._warehouse(),
            self.options.date,
            standard_tests(self.options.min_rows),
        )
        report = self._show(run.run(self.options.through, self.options.redo))
        if failed := report.where("status = 'failed'").first():
            raise ClaimsError(f"the {failed.stage} stage failed")

    def backfill(self) -> None:
        """Extract and load the runs that never reached the raw tables."""
        load.create_raw_tables(self._warehouse(), self.inputs)
        self._show(
            load.backfill(
                LandingZone.of(self.inputs),
                self._warehouse(),
                self.options.first,
                self.options.last,
            )
        )

    def extract(self) -> None:
        """Land all pulls, or all CSV deliveries, in the lake without loading them."""
        if self.options.channel == "csv":
            self._show(
                extract.ingest_csv(self.inputs.read("csv_files"), self._warehouse())
            )
        else:
            zone = LandingZone.of(self.inputs)
            self._show(
                extract.extraction_report(
                    zone, extract.extract_pages(zone, self._warehouse())
                )
            )

    def load(self) -> None:
        """Append the lake's unloaded runs to the raw tables, or let the newest replace each year."""
        job = load.replace_years if self.options.replace_years else load.load_lake
        raw_tables = load.create_raw_tables(self._warehouse(), self.inputs)
        self._show(job(Lake(self._warehouse(), self.options.channel), raw_tables))

    def build(self) -> None:
        """Build all models, or one layer."""
        stored = self._stored()
        self._show(
            stored.summary(stored.build(self.options.layer).require_success().built)
        )

    def rebuild(self) -> None:
        """Build one model and the models that depend on it."""
        stored = self._stored()
        self._show(
            stored.summary(stored.rebuild(self.options.model).require_success().built)
        )

    def refresh(self) -> None:
        """Rewrite the years of the feature table that new loads affect."""
        print(
            "rewritten years:",
            *refresh_features(self._stored().read(PART_B.raw_table), self._warehouse()),
        )

    def test(self) -> None:
        """Run the data-quality suite over the stored models."""
        require_passed(
            self._show(
                run_tests(
                    self._stored(),
                    self._warehouse(),
                    standard_tests(self.options.min_rows),
                )
            )
        )

    def freshness(self) -> None:
        """Check that both raw tables were loaded recently."""
        as_of = self.options.as_of or datetime.now(UTC)
        require_fresh(
            self._show(freshness(self._stored(), as_of, self.options.limit_hours))
        )

    def report(self) -> None:
        """Write the exploration report from the stored models."""
        self._show(write_profile_report(self._stored(), self._warehouse()))

    def review(self) -> None:
        """List the providers that the outlier analyses and anomaly scores of the stored models find."""
        self._show(
            review_providers(self._warehouse()).orderBy("signal_count", ascending=False)
        )

    def tables(self) -> None:
        """Name every stored table, as the sql command knows it."""
        print(*NamedTables(self._warehouse()).names(), sep="\n")

    def validate(self) -> None:
        """Check the columns of a Parquet delivery, tell how they drifted, and save them as a snapshot."""
        delivery = self.spark.read.parquet(self.options.path)
        dataset = self.options.dataset
        added, removed, note = guard.detect_drift(delivery, dataset, self._warehouse())
        print(
            note
            or f"added: {', '.join(added) or 'none'}; removed: {', '.join(removed) or 'none'}"
        )
        guard.validate(delivery, dataset, self._warehouse())

    def stream(self) -> None:
        """Run a streaming job over the Parquet files that arrive in INBOX/<table>/."""
        job = self._stream_job(self.options.job)
        options = self.options
        feeds = [
            read_feed_stream(
                self.spark, f"{options.inbox}/{feed}", feed, options.files_per_batch
            )
            for feed in job.feeds
        ]
        job.start(*feeds, every=options.every).awaitTermination()

    def _stream_job(self, name: str) -> StreamJob:
        if name in _CLAIM_STREAMS:
            return _CLAIM_STREAMS[name](self._warehouse())
        if name in _PAGE_STREAMS:
            return _PAGE_STREAMS[name](self._warehouse(), self.inputs.read("api_pulls"))
        alerts = OutlierAlerts(self._warehouse())
        if not alerts.benchmarks.exists():
            alerts.store_benchmarks(
                stage_claims(self._stored().read(PART_B.raw_table), PART_B)
            )
        return alerts

    def query(self) -> None:
        """Run one query of the list command; with a warehouse, on the claims and models that it holds."""
        query = discover_queries()[self.options.name]
        output = self.options.warehouse
        data = LoadedInputs(self.folder, self._warehouse()) if output else self.folder
        stores = "output" in inspect.signature(query).parameters
        self._deliver(
            query(self.spark, self.options.data, output=output)
            if stores
            else query(self.spark, data)
        )

    def sql(self) -> None:
        """Run a Spark SQL statement over the warehouse's tables."""
        NamedTables(self._warehouse()).create_views()
        self._deliver(self.spark.sql(self.options.statement))

    def _deliver(self, rows: DataFrame) -> None:
        if self.options.save:
            rows.write.parquet(self.options.save)
        else:
            self._show(rows)


def _add_pagination_options(option: AddOption) -> None:
    option(
        "--page-size",
        type=int,
        default=DEFAULT_PAGE_SIZE,
        help="records in a full page",
    )
    option(
        "--max-pages",
        type=int,
        default=DEFAULT_MAX_PAGES,
        help="most pages that one pull reads",
    )


def _add_drop_dir_options(option: AddOption) -> None:
    option(
        "--drop",
        help="take pages and CSV files from plain files under DROP/<dataset>/<run date>/",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimwright", description="Claims ingestion and analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List all queries.")

    def command(
        method: Callable[[Commands], None],
        needs_warehouse: bool = True,
        needs_data: bool = True,
    ) -> AddOption:
        own = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        own.set_defaults(method=method)
        own.add_argument(
            "--data", required=needs_data, help="folder of the input tables"
        )
        own.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the stored tables"
        )
        own.add_argument(
            "--rows", type=int, default=30, help="how many result rows to print"
        )
        return own.add_argument

    command(Commands.init)
    option = command(Commands.fetch, needs_warehouse=False)
    option("dates", nargs="+", type=date.fromisoformat, metavar="RUN_DATE")
    option(
        "--url", nargs=2, action="append", required=True, metavar=("DATASET", "ADDRESS")
    )
    _add_pagination_options(option)
    option(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="most requests under way at once",
    )
    option = command(Commands.daily)
    _add_drop_dir_options(option)
    option("date", type=date.fromisoformat, metavar="RUN_DATE")
    option(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    option(
        "--redo", action="store_true", help="also repeat the stages that have passed"
    )
    option(
        "--min-rows",
        type=int,
        default=MIN_STAGED_ROWS,
        help="least rows of a healthy staged table",
    )
    option = command(Commands.backfill)
    _add_drop_dir_options(option)
    option("--first", type=date.fromisoformat, metavar="RUN_DATE")
    option("--last", type=date.fromisoformat, metavar="RUN_DATE")
    option = command(Commands.extract)
    _add_drop_dir_options(option)
    option("--channel", choices=CHANNELS, default="pages")
    option = command(Commands.load)
    option("--channel", choices=CHANNELS, default="pages")
    option("--replace-years", action="store_true")
    option = command(Commands.build)
    option("--layer", choices=LAYERS)
    option = command(Commands.rebuild)
    option("model", choices=MODELS)
    command(Commands.refresh)
    option = command(Commands.test)
    option(
        "--min-rows",
        type=int,
        default=MIN_STAGED_ROWS,
        help="least rows of a healthy staged table",
    )
    option = command(Commands.freshness)
    option(
        "--as-of",
        type=datetime.fromisoformat,
        help="UTC unless it names a zone; by default now",
    )
    option("--limit-hours", type=float, default=FRESHNESS_LIMIT_HOURS)
    command(Commands.report)
    command(Commands.review, needs_data=False)
    command(Commands.tables, needs_data=False)
    option = command(Commands.validate, needs_data=False)
    option("dataset", choices=DATASET_NAMES)
    option("path")
    option = command(Commands.stream)
    option("job", choices=[*_PAGE_STREAMS, *_CLAIM_STREAMS, OutlierAlerts.name])
    option("--inbox", required=True)
    option(
        "--every",
        help="keep running at an interval such as '1 minute' instead of draining once",
    )
    option("--files-per-batch", type=int)
    option = command(Commands.query, needs_warehouse=False)
    option("name", choices=discover_queries(), metavar="NAME")
    option(
        "--save",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    option = command(Commands.sql, needs_data=False)
    option("statement")
    option(
        "--save",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimwright").setLevel(logging.INFO)
    settings = (
        _LARGE_VALUE_SETTINGS if options.command in _COMMANDS_READING_BODIES else {}
    )
    try:
        options.method(
            Commands(
                SparkSession.getActiveSession() or create_session(settings=settings),
                options,
            )
        )
    except ClaimsError as error:
        print(f"claimwright: {error}", file=sys.stderr)
        return 1
    return 0
