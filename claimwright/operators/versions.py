"""Deduplication of versioned records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the greatest ``order_by`` tuple (nulls sort lowest), plus any ``extra_aggs``.

    Unlike a ``row_number`` window, this uses partial aggregation before the shuffle, so a key with
    millions of duplicates shuffles only one row per task.
    """
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_winner"), *extra_aggs
    )
    return deduplicated_df.select(
        *keys, "_winner.*", *deduplicated_df.columns[len(keys) + 1 :]
    )


class MergeSpec(NamedTuple):
    """Rules for merging a record's versions: keep the greatest by ``order`` and total the ``sums`` columns."""

    keys: Sequence[str]
    order: Sequence[str]
    sums: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge to one row per key, returning the spec's columns in the order they appear in ``df``."""
        merged_df = deduplicate_by_max(
            df, self.keys, self.order, *[F.sum(name).alias(name) for name in self.sums]
        )
        return merged_df.select(
            *[name for name in df.columns if name in merged_df.columns]
        )
