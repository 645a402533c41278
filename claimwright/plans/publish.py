"""Publish warehouse tables under SQL-compatible names for dashboards and queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS
from claimwright.errors import ClaimsError
from claimwright.ml import anomaly, procedure_payment
from claimwright.models.catalog import MODELS
from claimwright.models.dictionary import data_dictionary
from claimwright.models.features import provider_year_measures
from claimwright.operators.frames import union_all
from claimwright.plans.build import StoredModels
from claimwright.plans.load import create_raw_tables
from claimwright.plans.report import write_profile_report
from claimwright.quality.suite import run_tests, standard_tests
from claimwright.session import run_concurrently
from claimwright.sources.inputs import Tables
from claimwright.storage.tables import Warehouse

_SCORE_TABLE_ALIASES = {
    f"{procedure_payment.MODEL_NAME}/predictions": "predict_procedure_payment",
    f"{anomaly.MODEL_NAME}/scores": "provider_anomaly_scores",
}
_PROVIDER_COLUMNS = (
    "rndrng_npi",
    "rndrng_prvdr_ccn",
    "provider_npi",
    "provider_ccn",
    "provider_id",
)


def _to_sql_name(table_name: str) -> str:
    """Convert a warehouse table name to a SQL identifier. Query result tables are named after their query."""
    name = _SCORE_TABLE_ALIASES.get(table_name, table_name)
    return name.removeprefix("report/").removeprefix("test_failures/").replace("/", "_")


class NamedTables:
    """Exposes an existing warehouse's tables under SQL-compatible names without building them."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._tables = {
            _to_sql_name(name): warehouse.table(name)
            for name in warehouse.table_names()
        }

    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        if name not in self._tables:
            raise ClaimsError(f"the warehouse has no table {name}")
        return self._tables[name].read()

    def create_views(self) -> None:
        """Register each table as a temporary view. Views are pinned to a version, so call again after a write."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)


def _count_rows_and_providers(
    df: DataFrame, table_name: str, table_kind: str
) -> DataFrame:
    provider_col = next(
        (column for column in _PROVIDER_COLUMNS if column in df.columns), None
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(table_kind).alias("table_kind"),
        F.count("*").alias("row_count"),
        (
            F.count_distinct(provider_col)
            if provider_col
            else F.lit(None).cast("bigint")
        ).alias("provider_count"),
    )


def publish(sources: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the raw and derived tables, then read each by its SQL name and return its row and provider counts.

    Test failures do not block publishing. Mart columns are documented in the ``data_dictionary`` table.
    """
    create_raw_tables(warehouse, sources)
    models = StoredModels(warehouse, sources)
    models.build().require_success()
    claims_df = models.read("stg_claims_partb")
    jobs = [
        lambda: run_tests(models, warehouse),
        lambda: write_profile_report(models, warehouse),
        lambda: procedure_payment.predict_latest_year(
            claims_df, warehouse, stored=True
        ),
        lambda: anomaly.score_anomalies(provider_year_measures(claims_df), warehouse),
        lambda: warehouse.store("data_dictionary", data_dictionary(models)),
    ]
    run_concurrently(warehouse.spark, jobs)
    names_by_kind = {
        "raw": [dataset.raw_table for dataset in DATASETS],
        "model": list(MODELS),
        "test_failures": [test.name for test in standard_tests()],
        "report": [_to_sql_name(name) for name in warehouse.table_names("report/")],
        "scores": list(_SCORE_TABLE_ALIASES.values()),
    }
    tables = NamedTables(warehouse)
    return union_all(
        _count_rows_and_providers(tables.read(name), name, kind)
        for kind, names in names_by_kind.items()
        for name in names
    )
