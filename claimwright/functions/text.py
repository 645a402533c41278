"""String helpers for normalizing column names, concatenating labels and building sort keys."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def lower_name(name: Column | str) -> Column:
    """Lowercase a column name. ASCII names bypass ``lower``, which takes seconds to initialize on each executor."""
    is_ascii = F.length(name) == F.octet_length(name)
    return F.when(
        is_ascii, F.translate(name, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(name))


def normalize_column_names(names: Column | str) -> Column:
    """Lowercase and deduplicate an array of column names, dropping nulls. A null array becomes empty."""
    normalized = F.array_distinct(F.transform(F.array_compact(names), lower_name))
    return F.coalesce(normalized, F.array().cast("array<string>"))


def concat_sorted(names: Column | str) -> Column:
    """Sort names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")


def nulls_last_sort_fields(*columns: str) -> list[Column]:
    """Return struct fields that make ``min`` order by these columns with nulls last, preserving their names."""
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"{column}_is_null"), F.col(column)]
    return fields
