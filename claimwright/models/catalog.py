"""Catalog of the eight warehouse models, with their dependencies and storage settings."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS, PART_A, PART_B
from claimwright.models import features, intermediate, marts, staging
from claimwright.sources.inputs import Tables
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Table, Warehouse

LAYERS = ("staging", "intermediate", "marts")


@dataclass(frozen=True)
class Model:
    """A table that ``build`` derives from the tables named in ``inputs``.

    The sum of ``control_column`` is reported with each build as a control total for comparing builds.
    ``audit_column`` holds the build timestamp in the stored table. ``build_keys`` is a much cheaper
    builder that produces the same rows from the same inputs, with only the key and attribute columns.
    ``build_unstored`` replaces ``build`` when the claims are not materialized and so are expensive to re-read.
    Neither alternative builder receives ``shortcuts``, the inputs that only save work once materialized.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    control_column: str = "total_services"
    partition_by: tuple[str, ...] = ()
    audit_column: str | None = None
    build_keys: Callable[..., DataFrame] | None = None
    build_unstored: Callable[..., DataFrame] | None = None
    shortcuts: tuple[str, ...] = ()

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, self.partition_by)

    def audited(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.audit_column, F.current_timestamp())
            if self.audit_column
            else df
        )

    def write(self, warehouse: Warehouse, df: DataFrame) -> Table:
        """Overwrite the model's table with ``df``."""
        return self.table(warehouse).replace(self.audited(df))


# Listed in topological order: each model comes after its dependencies.
MODELS = {
    model.name: model
    for model in (
        Model(
            "stg_claims_parta",
            "staging",
            ("claims_part_a",),
            partial(staging.stage_claims, dataset=PART_A),
            control_column="total_discharges",
            audit_column="loaded_at",
        ),
        Model(
            "stg_claims_partb",
            "staging",
            ("claims_part_b",),
            partial(staging.stage_claims, dataset=PART_B),
            partition_by=("claim_year",),
            audit_column="loaded_at",
        ),
        Model(
            "stg_providers",
            "staging",
            ("stg_claims_partb",),
            staging.providers,
            control_column="years_active",
        ),
        Model(
            "int_claims_joined",
            "intermediate",
            ("stg_claims_parta", "stg_claims_partb", "stg_providers"),
            intermediate.claims_joined,
            control_column="volume",
            partition_by=("claim_type",),
        ),
        Model(
            "int_procedure_rollup",
            "intermediate",
            ("stg_claims_partb",),
            intermediate.procedure_rollup,
        ),
        Model(
            "mart_provider_utilization",
            "marts",
            ("stg_claims_partb", "stg_providers"),
            marts.provider_utilization,
            control_column="total_claims",
            build_keys=lambda _, providers: marts.provider_utilization_keys(providers),
            build_unstored=lambda claims, _: marts.provider_utilization_in_one_pass(
                claims
            ),
        ),
        Model(
            "mart_procedure_benchmarks",
            "marts",
            ("stg_claims_partb", "state_codes", "int_procedure_rollup"),
            marts.procedure_benchmarks,
            build_keys=marts.procedure_benchmark_keys,
            build_unstored=lambda claims, states: marts.procedure_benchmarks(
                checkpoint(marts.select_price_columns(claims)), states
            ),
            shortcuts=("int_procedure_rollup",),
        ),
        Model(
            "mart_ml_features",
            "marts",
            ("stg_claims_partb",),
            features.ml_features,
            partition_by=("claim_year",),
            audit_column="updated_at",
            build_keys=features.ml_feature_keys,
        ),
    )
}


def get_models_with_dependents(
    names: Iterable[str], models: Mapping[str, Model] = MODELS
) -> list[str]:
    """Return the named models and all their transitive dependents, in build order."""
    selected = set(names)
    if unknown := sorted(selected - models.keys()):
        raise ValueError(f"unknown models {unknown}; choose from {list(models)}")
    for model in models.values():
        if selected.intersection(model.inputs):
            selected.add(model.name)
    return [name for name in models if name in selected]


class LazyModels:
    """Reads input tables and models by name, building each model on first access.

    ``keys_only`` builds the marts without their metric columns, for checks that do not need them.
    ``stage_once`` checkpoints the staged claims, for callers that reuse them heavily.
    """

    def __init__(
        self, sources: Tables, keys_only: bool = False, stage_once: bool = False
    ):
        self.spark = sources.spark
        self._sources = sources
        self._keys_only = keys_only
        self._kept = (
            [dataset.staged_model for dataset in DATASETS] if stage_once else []
        )
        self._derived: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in MODELS}

    def read(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._sources.read(name)
        with self._locks[name]:
            if name not in self._derived:
                df = self._derive(MODELS[name])
                self._derived[name] = checkpoint(df) if name in self._kept else df
            return self._derived[name]

    def _derive(self, model: Model) -> DataFrame:
        build = model.build_keys if self._keys_only else model.build_unstored
        return (build or model.build)(
            *[self.read(name) for name in model.inputs if name not in model.shortcuts]
        )


class AvailableModels(LazyModels):
    """``LazyModels`` over an ``InputFolder`` that reads already materialized models instead of rebuilding them."""

    def _derive(self, model: Model) -> DataFrame:
        materialized = self._sources.built_model(model.name)
        return (
            super()._derive(model)
            if materialized is None
            else materialized.drop(*filter(None, [model.audit_column]))
        )
