"""Peer group statistics and z-scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.statistics import mean, sample_stddev, z_score
from claimwright.operators.lookup import join_lookup


def peer_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``peer_count``, and the ``peer_avg`` and ``peer_stddev`` of ``value_col``."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("peer_count"),
        mean(value_col).alias("peer_avg"),
        sample_stddev(value_col).alias("peer_stddev"),
    )


def with_peer_z_score(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the ``peer_stats`` columns and each row's ``z_score``. Rows with a null key have no peers.

    This aggregates and joins back, because a window would put each group into one task. ``df`` is
    read twice, so it should be a scan or a checkpoint.
    """
    joined = join_lookup(df, peer_stats(df, keys, value_col), keys, "left")
    return joined.withColumn("z_score", z_score(value_col, "peer_avg", "peer_stddev"))
