"""Additive models with one effect per provider, procedure or other key, estimated by backfitting.

The number of effects grows with key cardinality, so they stay in DataFrames: each step is a join and an aggregation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.models.intermediate import PHYSICIAN_CLAIM_KEY
from claimwright.operators.lookup import LookupJoin
from claimwright.operators.sizing import group_row_limit, measure
from claimwright.storage.scratch import checkpoint

PRICE_EFFECT_SWEEPS = 10


@dataclass(frozen=True)
class Factor:
    """A model term with one effect per value of ``keys``, shrunk towards zero by a pseudo-count of ``shrinkage``."""

    name: str
    keys: tuple[str, ...]
    shrinkage: float = 0.0


_PROCEDURE_FACTOR = Factor("procedure_effect", ("hcpcs_code", "claim_year"))
_PROVIDER_FACTOR = Factor("provider_effect", ("provider_npi",))


def _refit_factor(
    cells: DataFrame, factor: Factor, other_factors: Iterable[Factor]
) -> DataFrame:
    """Estimate a factor's effects as mean residuals. ``cells`` must include the effect columns of ``other_factors``."""
    residual = F.col("total") - F.col("row_count") * sum(
        F.col(other.name) for other in other_factors
    )
    row_count = F.sum("row_count")
    return cells.groupBy(*factor.keys).agg(
        row_count.alias("row_count"),
        (F.sum(residual) / (row_count + factor.shrinkage)).alias(factor.name),
    )


def fit_effects(
    cells: DataFrame, factors: Sequence[Factor], num_sweeps: int
) -> dict[Factor, DataFrame]:
    """Return a DataFrame per factor with its keys, ``row_count`` and an effect column named after the factor.

    Each row of ``cells`` needs non-null keys for every factor, a ``row_count`` and the ``total`` of the
    target variable. Effects start at zero, and each sweep refits the factors in turn. ``cells`` is read in
    every step, so it should be checkpointed.
    """
    effects: dict[Factor, DataFrame] = {}
    join_strategies: dict[Factor, LookupJoin] = {}
    for _ in range(num_sweeps):
        for factor in factors:
            joined = cells
            other_factors = [other for other in effects if other != factor]
            for other in other_factors:
                joined = join_strategies[other].join(
                    joined, effects[other].drop("row_count")
                )
            fitted = measure(_refit_factor(joined, factor, other_factors))
            effects[factor] = fitted.rows
            if factor not in join_strategies:
                join_strategies[factor] = LookupJoin.choose(cells, fitted, factor.keys)
    return effects


def _fit_partitioned_provider_effects(
    cells: DataFrame, procedure_effects: DataFrame, num_sweeps: int
) -> DataFrame:
    """Backfit provider effects from initial procedure effects that are small enough for a single task.

    ``cells`` is partitioned by provider once and never shuffled again: each sweep computes provider effects
    within those partitions. A provider has at most one cell per row of ``procedure_effects``.
    """
    provider_window = Window.partitionBy(*_PROVIDER_FACTOR.keys)
    provider_effect = F.expr(f"sum(total - row_count * {_PROCEDURE_FACTOR.name})").over(
        provider_window
    ) / F.sum("row_count").over(provider_window)
    partitioned_cells = (
        cells.repartition(*_PROVIDER_FACTOR.keys)
        .sortWithinPartitions(*_PROVIDER_FACTOR.keys)
        .persist()
    )

    def join_procedure_effects(effects: DataFrame) -> DataFrame:
        return partitioned_cells.join(
            F.broadcast(effects.drop("row_count")), list(_PROCEDURE_FACTOR.keys)
        )

    try:
        for _ in range(num_sweeps - 1):
            cells_with_effects = join_procedure_effects(procedure_effects).withColumn(
                _PROVIDER_FACTOR.name, provider_effect
            )
            procedure_effects = checkpoint(
                _refit_factor(cells_with_effects, _PROCEDURE_FACTOR, [_PROVIDER_FACTOR])
            )
        return checkpoint(
            _refit_factor(
                join_procedure_effects(procedure_effects),
                _PROVIDER_FACTOR,
                [_PROCEDURE_FACTOR],
            )
        )
    finally:
        partitioned_cells.unpersist()


def fit_provider_price_effects(
    physician_claims: DataFrame, num_sweeps: int = PRICE_EFFECT_SWEEPS
) -> DataFrame:
    """Estimate each provider's price multiplier, controlling for the procedures it bills."""
    cells = checkpoint(
        physician_claims.where("avg_medicare_payment > 0")
        .groupBy(*PHYSICIAN_CLAIM_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.log("avg_medicare_payment")).alias("total"),
        )
    )
    procedure_effects = measure(_refit_factor(cells, _PROCEDURE_FACTOR, []))
    if (
        procedure_effects.fits_broadcast
        and procedure_effects.row_count <= group_row_limit(cells.sparkSession)
    ):
        provider_effects = _fit_partitioned_provider_effects(
            cells, procedure_effects.rows, num_sweeps
        )
    else:
        provider_effects = fit_effects(
            cells, [_PROCEDURE_FACTOR, _PROVIDER_FACTOR], num_sweeps
        )[_PROVIDER_FACTOR]
    return provider_effects.select(
        "provider_npi", "row_count", F.exp(_PROVIDER_FACTOR.name).alias("price_factor")
    )
