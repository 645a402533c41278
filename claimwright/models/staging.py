"""Staging models: rename, trim, cast and filter raw claims, and build the provider directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.datasets import Dataset, SourceField
from claimwright.functions.numbers import read_amount, read_count
from claimwright.functions.text import concat_matching_labels, nulls_last_sort_fields
from claimwright.operators.frames import require_columns
from claimwright.sources.inputs import Data, InputFolder

_PARSERS = {"text": F.trim, "count": read_count, "amount": read_amount}

PROVIDER_ATTRIBUTES = ["provider_name", "provider_specialty", "provider_state"]


def _cast_field(field: SourceField) -> Column:
    return _PARSERS[field.kind](field.raw).alias(field.staged)


def with_typed_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the typed staging columns, preserving all raw rows and columns."""
    require_columns(raw, dataset.raw_columns, dataset.raw_table)
    rule_columns = {rule.column for rule in dataset.rules}
    rule_casts = [
        _cast_field(field) for field in dataset.fields if field.staged in rule_columns
    ]
    other_casts = [
        _cast_field(field)
        for field in dataset.fields
        if field.staged not in rule_columns
    ]
    # Catalyst inlines a projected expression into each filter on it, which would parse the numeric rule
    # columns three times. A single-row generator parses them once; the other columns can still be pruned.
    return raw.select("*", F.inline(F.array(F.struct(*rule_casts))), *other_casts)


def passes_staging_rules(dataset: Dataset) -> Column:
    """Return a predicate for typed rows that pass every staging rule. A null result counts as a failure."""
    return F.expr(
        " AND ".join(f"({rule.column} {rule.test})" for rule in dataset.rules)
    )


def is_rejected(dataset: Dataset) -> Column:
    """Return a predicate for typed rows that staging rejects. The result is never null."""
    return ~passes_staging_rules(dataset).eqNullSafe(True)


def stage_claims(
    raw: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage rows that pass the dataset's rules, retaining duplicates and the raw columns in ``keep``."""
    typed = with_typed_columns(raw, dataset)
    return typed.where(passes_staging_rules(dataset)).selectExpr(
        *dataset.staged_columns, *keep
    )


def read_staged(
    spark: SparkSession, data_dir: Data, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the built staging model if it exists and ``keep`` is empty; otherwise stage the raw table."""
    inputs = InputFolder.of(spark, data_dir)
    if not keep and (staged := inputs.built_model(dataset.staged_model)) is not None:
        return staged.select(*dataset.staged_columns)
    return stage_claims(inputs.read(dataset.raw_table), dataset, keep)


def rejected_claims(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the unmodified raw rows that ``stage_claims`` drops, listing every failed rule in ``reasons``."""
    failure_conditions = {
        rule.reason: F.expr(f"({rule.column} {rule.test}) IS NOT TRUE")
        for rule in dataset.rules
    }
    rejected = with_typed_columns(raw, dataset).where(is_rejected(dataset))
    return rejected.select(
        *raw.columns, concat_matching_labels(failure_conditions).alias("reasons")
    )


def count_rejects_by_reason(rejected: DataFrame) -> DataFrame:
    """Count rejected rows per reason. A row with several reasons counts once for each."""
    reasons = rejected.select(F.explode(F.split("reasons", ",")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count("*").alias("row_count"))


def cast_failures(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return non-null raw values that cast to null, with their total and staged row counts."""
    failures = [
        F.expr(
            f"""IF({field.raw} IS NOT NULL AND {field.staged} IS NULL,
                   struct('{field.raw}' AS column_name, {field.raw} AS raw_value), NULL)"""
        )
        for field in dataset.fields
        if field.kind != "text"
    ]
    return (
        with_typed_columns(raw, dataset)
        .select(
            passes_staging_rules(dataset).alias("kept"), F.inline(F.array(*failures))
        )
        .where("raw_value IS NOT NULL")
        .groupBy(F.lit(dataset.name).alias("dataset"), "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"), F.count_if("kept").alias("staged_rows"))
    )


def providers(physician_claims: DataFrame, **figures: Column) -> DataFrame:
    """Return one row per NPI with its latest name, specialty and location, and its active billing years.

    Ties within the latest year are broken by name, specialty, state and city, ascending with nulls last.
    ``figures`` are additional aggregates over the provider's claims, computed in the same pass.
    """
    attributes = [*PROVIDER_ATTRIBUTES, "provider_city"]
    recency_order = F.struct(
        (-F.col("claim_year")).alias("age"), *nulls_last_sort_fields(*attributes)
    )
    return (
        physician_claims.groupBy("provider_npi")
        # Staging only accepts calendar years since the first claim year, so the collected set stays small.
        .agg(
            F.collect_set("claim_year").alias("years"),
            F.min(recency_order).alias("newest"),
            *[metric.alias(name) for name, metric in figures.items()],
        ).select(
            "provider_npi",
            *[F.col("newest")[name].alias(name) for name in attributes],
            F.array_min("years").alias("first_year"),
            F.array_max("years").alias("last_year"),
            F.size("years").alias("years_active"),
            *figures,
        )
    )
