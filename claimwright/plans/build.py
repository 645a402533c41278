"""Materialize models in a warehouse, building each from its stored upstream tables."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimwright.errors import ModelBuildError
from claimwright.models.catalog import LAYERS, MODELS, Model, get_models_with_dependents
from claimwright.operators.frames import union_all
from claimwright.session import run_concurrently
from claimwright.sources.inputs import Tables
from claimwright.storage.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    """Row counts of built models, errors of failed models, and models skipped due to an upstream failure."""

    built: dict[str, int] = field(default_factory=dict)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def require_success(self) -> "BuildResult":
        if self.failed:
            cause = next(iter(self.failed.values()))
            raise ModelBuildError(
                f"failed: {sorted(self.failed)}; skipped: {sorted(self.skipped)}"
            ) from cause
        return self


class StoredModels:
    """Builds and reads warehouse models. Non-model tables missing from the warehouse are read from ``sources``."""

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Tables,
        models: Mapping[str, Model] = MODELS,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.sources = sources
        self.models = models

    def read(self, name: str) -> DataFrame:
        table = self.warehouse.table(name)
        return (
            table.read()
            if name in self.models or table.exists()
            else self.sources.read(name)
        )

    def build(self, layer: str | None = None) -> BuildResult:
        """Build all models, or only those in ``layer`` using the stored upstream layers."""
        if layer not in (None, *LAYERS):
            raise ValueError(f"unknown layer {layer!r}; choose from {LAYERS}")
        return self._build(
            [
                name
                for name, model in self.models.items()
                if layer in (None, model.layer)
            ]
        )

    def rebuild(self, name: str) -> BuildResult:
        """Rebuild a model and its dependents, leaving all other models' files untouched."""
        return self._build(get_models_with_dependents([name], self.models))

    def summary(self, names: Collection[str] | None = None) -> DataFrame:
        """Return each model's row count and control total, computed from its stored table."""
        return union_all(
            self.read(model.name).agg(
                F.lit(model.name).alias("model_name"),
                F.lit(model.layer).alias("layer"),
                F.count("*").alias("row_count"),
                F.zeroifnull(F.sum(model.control_column)).alias("control_total"),
            )
            for model in self.models.values()
            if names is None or model.name in names
        )

    def _build(self, names: list[str]) -> BuildResult:
        """Build layers in order. Within a layer, models with no pending dependencies are built concurrently."""
        result = BuildResult()
        for layer in LAYERS:
            pending = [name for name in names if self.models[name].layer == layer]
            while ready := [
                name
                for name in pending
                if set(self.models[name].inputs).isdisjoint(pending)
            ]:
                run_concurrently(
                    self.spark,
                    [
                        partial(self._attempt, self.models[name], result)
                        for name in ready
                    ],
                )
                pending = [name for name in pending if name not in ready]
        return result

    def _attempt(self, model: Model, result: BuildResult) -> None:
        """Build one model, recording any failure instead of raising so that only its dependents are skipped."""
        if any(
            name in result.failed or name in result.skipped for name in model.inputs
        ):
            result.skipped.append(model.name)
            return
        try:
            df = model.build(*map(self.read, model.inputs))
            observation = Observation()
            model.write(
                self.warehouse, df.observe(observation, F.count("*").alias("rows"))
            )
            result.built[model.name] = observation.get["rows"]
        except Exception as error:
            log.error("model %s failed: %s", model.name, error)
            result.failed[model.name] = error
