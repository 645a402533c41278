"""Synthetic text and DataFrame builders for the edge-case rows and columns that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators.frames import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_bits _cell _document _found _gone _key _removed _salt _score _verdict blocked bucket component_id content "
    "count document draw fingerprint host item keep length line lists lot path place row rows score seed start "
    "words odd.name"
).split()

_SYLLABLES = "an be co da el fi go hu in jo ka lu me no or pa qui ra so tu".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def words(seed: int, num_words: int) -> list[str]:
    """Generate random pseudo-words mixed with about 25% function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def prose(seed: int, num_words: int = 80) -> str:
    return " ".join(words(seed, num_words)).capitalize() + "."


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("theirs").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ]
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    ).repartition(2)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
