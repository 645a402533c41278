"""Type validation against column specs, and type drift detection between runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS
from claimwright.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from claimwright.functions.text import lower_name, concat_sorted
from claimwright.operators.frames import union_all
from claimwright.operators.lookup import join_lookup
from claimwright.sources.json_pages import page_value_types
from claimwright.sources.landing import LandingZone
from claimwright.storage.scratch import checkpoint_with_metrics


def get_effective_specs(runs: DataFrame, column_specs: DataFrame) -> DataFrame:
    """Return the version of the column specs in effect for each dataset and ``run_date``."""
    run_dates = runs.selectExpr(
        "dataset", "run_date", "true AS is_run", "date(NULL) AS begins"
    )
    versions = column_specs.selectExpr(
        "dataset", "valid_from AS run_date", "false AS is_run", "valid_from AS begins"
    )
    # Each window partition holds at most two rows per calendar day.
    latest_valid_from = F.max("begins").over(
        Window.partitionBy("dataset").orderBy("run_date")
    )
    return (
        run_dates.unionByName(versions)
        .distinct()
        .withColumn("valid_from", latest_valid_from)
        .where("is_run")
        .select("dataset", "run_date", "valid_from")
        .join(column_specs, ["dataset", "valid_from"])
    )


def check_column_types(zone: LandingZone, column_specs: DataFrame) -> DataFrame:
    """Count invalid values for each landed run and effective numeric spec, and include one example."""
    raw_columns = sorted(
        {column for dataset in DATASETS for column in dataset.raw_columns}
    )
    should_check = F.col("value_type").isin("integer", "decimal") & F.col(
        "column_name"
    ).isin(raw_columns)
    specs, metrics = checkpoint_with_metrics(
        get_effective_specs(zone.pulls, column_specs).where(should_check),
        names=F.collect_set("column_name"),
    )
    value_dfs = []
    for dataset in DATASETS:
        # Decode only columns that have a numeric spec. Including year ensures the list is never empty.
        columns = [
            column
            for column in dataset.raw_columns
            if column in (*metrics["names"], "year")
        ]
        unpivoted = zone.records(dataset, columns).unpivot(
            "run_date", columns, "column_name", "value"
        )
        value_dfs.append(unpivoted.withColumn("dataset", F.lit(dataset.name)))

    value = F.col("value")
    is_integer = value.rlike(INTEGER_PATTERN)
    is_decimal = value.rlike(DECIMAL_PATTERN)
    is_valid = F.when(F.col("value_type") == "integer", is_integer).otherwise(
        is_decimal
    )
    group_keys = [
        "dataset",
        "run_date",
        "column_name",
        "valid_from",
        "value_type",
        "spec_id",
    ]
    return (
        join_lookup(union_all(value_dfs), specs, ["dataset", "run_date", "column_name"])
        # Hash-aggregate valid values into one row per group, so the sort-based min has few rows to sort.
        .groupBy(*group_keys, F.when(~is_valid, value).alias("unfit"))
        .agg(F.count(value).alias("occurrences"))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(occurrences) AS value_count"),
            F.expr("sum(IF(unfit IS NULL, 0, occurrences)) AS bad_count"),
            F.expr("min(unfit) AS bad_example"),
        )
        .drop("spec_id")
    )


def detect_type_changes(accepted_pages: DataFrame) -> DataFrame:
    """Return the runs where a column's JSON types differ from the previous run that had values for it."""
    # After aggregation, each window partition has one row per run date and each set has at most five types.
    column_window = Window.partitionBy("dataset", "column_name").orderBy("run_date")
    return (
        accepted_pages.select("dataset", "run_date", F.inline(page_value_types("body")))
        .groupBy("dataset", lower_name("key").alias("column_name"), "run_date")
        .agg(concat_sorted(F.collect_set("json_type")).alias("new_types"))
        .select(
            "dataset",
            "column_name",
            "run_date",
            F.lag("run_date").over(column_window).alias("previous_run_date"),
            F.lag("new_types").over(column_window).alias("old_types"),
            "new_types",
        )
        .where("old_types <> new_types")
    )
