"""Schema check queries that run directly on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.schemas import snapshots, types, validation, watch
from claimwright.sources.inputs import InputFolder
from claimwright.sources.landing import LandingZone, has_records
from claimwright.storage.tables import Warehouse


def validate_pull_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validation status and the missing and unexpected columns of each non-empty pull."""
    validated_pulls = LandingZone.of(InputFolder(spark, data_dir)).verdicts.where(
        has_records()
    )
    return validated_pulls.select(
        "pull_id", "dataset", "status", "missing_columns", "unexpected_columns"
    )


def schema_expected_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected or staged columns missing from accepted pulls, along with any unknown columns."""
    return validation.find_schema_gaps(
        LandingZone.of(InputFolder(spark, data_dir)).accepted_pulls
    )


def schema_snapshot_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a schema snapshot for each accepted pull and return the full stored history."""
    inputs = InputFolder(spark, data_dir)
    new_snapshots = snapshots.build_snapshots(LandingZone.of(inputs).accepted_pulls)
    history = snapshots.save_snapshots(
        Warehouse(spark, output), inputs.read("schema_snapshots"), new_snapshots
    )
    return snapshots.describe_history(history)


def drift_across_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each pull's schema with the snapshot history from earlier pulls, then save its snapshot."""
    inputs = InputFolder(spark, data_dir)
    return watch.check_pulls(
        LandingZone.of(inputs),
        inputs.read("schema_snapshots"),
        Warehouse(spark, output),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns each pull added or removed relative to the latest prior snapshot."""
    inputs = InputFolder(spark, data_dir)
    return snapshots.detect_drift(
        LandingZone.of(inputs).verdicts.where(has_records()),
        inputs.read("schema_snapshots"),
    )


def schema_history_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List column additions and removals across the input snapshots and any stored in the warehouse."""
    input_snapshots = InputFolder(spark, data_dir).read("schema_snapshots")
    return snapshots.history_changes(
        snapshots.merge_snapshot_history(Warehouse(spark, output), input_snapshots)
        if output
        else input_snapshots
    )


def schema_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed values that do not match the numeric types in effect on their run date."""
    inputs = InputFolder(spark, data_dir)
    return types.check_column_types(LandingZone.of(inputs), inputs.read("column_specs"))


def schema_retyped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns whose JSON type changed between runs, such as amounts going from string to number."""
    return types.detect_type_changes(
        LandingZone.of(InputFolder(spark, data_dir)).accepted_pages()
    )
