"""Column helpers that prevent name collisions between an operator's internal columns and the caller's."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def text_key(id_column: str = "doc_id") -> Column:
    """Build a null-safe join key from the id and a hash of ``text``, which distinguishes texts that share an id."""
    return F.struct(F.col(id_column), F.xxhash64("text").alias("text_hash"))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from one or more literal rows using only SQL expressions."""
    structs = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
