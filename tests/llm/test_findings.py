"""Test the Bloom filter join against a regular join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwright.llm.columns import text_key
from claimwright.llm.findings import join_with_bloom_filter, split_by_bloom_filter
from tests.llm.corpus import assert_native_plan, documents


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "key", [text_key, lambda: F.col("doc_id")], ids=["id and text", "id"]
)
def test_bloom_filter_join_matches_regular_join_without_broadcast(
    spark_at_scale, key, how
):
    docs_df = documents(
        spark_at_scale,
        [(1, None), (None, "a"), (None, "b"), (3, "a"), (3, "a"), (3, "b"), (4, "")],
    )
    findings_df = docs_df.where("text = 'a' OR text IS NULL").select(
        key().alias("about"), F.lit([7]).alias("finding")
    )
    joined_df = join_with_bloom_filter(docs_df, key(), findings_df.distinct(), how)
    expected_df = docs_df.join(
        findings_df.distinct(), key() == F.col("about"), how
    ).drop("about")
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(map(str, joined_df.collect())) == Counter(
        map(str, expected_df.collect())
    )
    assert_native_plan(joined_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 4)
    candidates_df, unmatched_df = split_by_bloom_filter(df, F.col("id"), keys_df)
    assert unmatched_df.where("id % 4 = 0").isEmpty()
    assert 50_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 50_150
