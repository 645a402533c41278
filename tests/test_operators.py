"""Test that skew-aware operators match their standard equivalents and balance rows across partitions."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.operators import distribution
from claimwright.operators.frames import (
    checkpoint_with_range,
    checkpoint_with_values,
    create_small_dataframe,
)
from claimwright.operators.lookup import join_lookup
from claimwright.operators.ranking import with_rank
from claimwright.operators.running import (
    preceding_rows_window,
    with_preceding_max,
    with_preceding_totals,
)
from claimwright.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    dispatch_by_group_size,
    measure,
)
from claimwright.operators.streaks import with_streak_number
from claimwright.operators.versions import deduplicate_by_max
from tests.builders import to_sorted_tuples
from tests.comparing import assert_same_rows


def _make_skewed_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame with a hot key (a third of rows), a large null group, small groups, and tied and null values."""
    return spark.range(600, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN string(id % 47) END AS key",
        "IF(id % 13 = 0, NULL, pmod(hash(id), 40) - 10) AS amount",
        "1 + id % 4 AS copies",
    )


@pytest.fixture(scope="module")
def spark_with_many_tasks(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def _max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_broadcast_eligibility_accounts_for_byte_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "10000")
    assert measure(session.range(3).selectExpr("'x' AS text"))[1:] == (3, True)
    assert measure(session.range(3).selectExpr("repeat('x', 5000) AS text"))[1:] == (
        3,
        False,
    )
    assert measure(session.range(3).selectExpr("array(repeat('x', 5000)) AS texts"))[
        1:
    ] == (3, False)
    assert measure(session.range(3).where("false"))[1:] == (0, True)


def test_only_oversized_groups_use_large_group_plan(spark_with_hot_groups):
    def tag_with_plan(plan: str):
        return lambda df: df.withColumn("plan", F.lit(plan))

    routed_df = dispatch_by_group_size(
        _make_skewed_df(spark_with_hot_groups),
        ["key"],
        tag_with_plan("small"),
        tag_with_plan("large"),
    )
    assert routed_df.count() == 600
    assert to_sorted_tuples(
        routed_df.where("plan = 'large'").groupBy("key").count()
    ) == [(None, 40), ("hot", 200)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("5", 3), (None, 4), ("unused", 5)]
    lookup_df = create_small_dataframe(
        spark_at_scale, lookup_rows, "key string, figure int"
    )
    facts_df = _make_skewed_df(spark_at_scale)
    assert_same_rows(
        join_lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark_with_many_tasks):
    facts_df = spark_with_many_tasks.range(20_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark_with_many_tasks.range(20_000).selectExpr(
        "id AS key", "-id AS figure"
    )
    assert _max_partition_fraction(join_lookup(facts_df, lookup_df, ["key"])) < 0.1


def test_running_total_distributes_single_group_of_close_values_across_partitions(
    spark_with_many_tasks,
):
    df = spark_with_many_tasks.range(20_000).selectExpr(
        "id", "'only' AS key", "2 + id * 1e-12 AS x", "1 AS one"
    )
    totals_df = with_preceding_totals(df, ["key"], ["x"], {"before": "one"}).where(
        "before = id"
    )
    assert totals_df.count() == 20_000
    assert _max_partition_fraction(totals_df) < 0.25


def test_rank_matches_window_function(any_spark):
    df = _make_skewed_df(any_spark)
    window_rank = F.rank().over(
        Window.partitionBy("key").orderBy(F.desc_nulls_last("amount"))
    )
    assert_same_rows(
        with_rank(df, ["key"], "amount", "place"), df.withColumn("place", window_rank)
    )


def test_running_max_matches_window_function(any_spark):
    df = _make_skewed_df(any_spark)
    window_max = F.max("amount").over(preceding_rows_window(["key"], ["id"]))
    assert_same_rows(
        with_preceding_max(df, ["key"], ["id"], "amount", "peak"),
        df.withColumn("peak", window_max),
    )


def test_weighted_distribution_stats_match_numpy(any_spark):
    df = _make_skewed_df(any_spark)
    stats_df = (
        distribution.of(df, ["key"], "amount", weight="copies")
        .groupBy("key")
        .agg(
            distribution.mean(),
            distribution.stddev(),
            distribution.percentile(0.3),
            distribution.discrete_percentile(50),
        )
    )
    groups: dict[str, list[int]] = {}
    for row in df.where("amount IS NOT NULL").collect():
        groups.setdefault(row.key, []).extend([row.amount] * row.copies)
    actual = {key: values for key, *values in stats_df.collect()}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        discrete_median = np.quantile(values, 0.5, method="inverted_cdf")
        expected = [
            np.mean(values),
            np.std(values, ddof=1),
            np.quantile(values, 0.3),
            discrete_median,
        ]
        assert actual[key] == pytest.approx(expected)


def test_streaks_break_at_gaps_and_changes_but_not_between_nulls(spark):
    provider_years = [
        ("p", 2015, None),
        ("p", 2016, None),
        ("p", 2017, "AA"),
        ("p", 2019, "AA"),
        ("p", 2020, "AA"),
    ]
    df = create_small_dataframe(
        spark, provider_years, "provider string, year int, state string"
    )
    assert to_sorted_tuples(
        with_streak_number(df, "provider", "year", ["state"]), "streak"
    ) == [(1,), (1,), (2,), (3,), (3,)]


def test_deduplicate_by_max_keeps_entire_max_row_and_ranks_nulls_lowest(spark):
    df = create_small_dataframe(
        spark,
        [("k", None, 9), ("k", 1, 8), ("k", 2, None)],
        "key string, run int, figure int",
    )
    assert to_sorted_tuples(
        deduplicate_by_max(df, ["key"], ["run", "figure"], F.count("*").alias("n"))
    ) == [("k", 2, None, 3)]


@pytest.mark.parametrize(
    ("narrow", "matches"),
    [(checkpoint_with_range, [2, 3, 4]), (checkpoint_with_values, [2, 4])],
)
def test_checkpoint_returns_filter_predicate_for_other_tables(spark, narrow, matches):
    df = spark.range(7)
    assert to_sorted_tuples(df.where(narrow(df.where("id IN (2, 4)"), "id")[1])) == [
        (match,) for match in matches
    ]
    assert df.where(narrow(df.where("id < 0"), "id")[1]).isEmpty()
