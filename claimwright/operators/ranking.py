"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.lookup import join_lookup
from claimwright.operators.running import with_preceding_totals
from claimwright.operators.sizing import dispatch_by_group_size
from claimwright.storage.scratch import checkpoint


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a SQL ``rank()`` ordered by ``value_col`` descending, nulls last. Null keys also form groups.

    Small groups use a window function. Large groups are counted per distinct value, ranked across
    tasks and joined back, so that neither a large group nor many tied rows overload one task.
    """
    sort_order = F.desc_nulls_last(value_col)

    def rank_small_groups(small_df: DataFrame) -> DataFrame:
        return small_df.withColumn(
            output_col, F.rank().over(Window.partitionBy(*keys).orderBy(sort_order))
        )

    def rank_large_groups(large_df: DataFrame) -> DataFrame:
        join_key = F.struct(*keys, value_col).alias("_tie")
        counts = with_preceding_totals(
            large_df.groupBy(*keys, value_col).count(),
            keys,
            [sort_order],
            {"ahead": "count"},
        )
        ranks = counts.select(join_key, F.expr("int(ahead + 1)").alias(output_col))
        return join_lookup(large_df.select("*", join_key), ranks, ["_tie"]).drop("_tie")

    return dispatch_by_group_size(
        checkpoint(df), keys, rank_small_groups, rank_large_groups
    )
