"""Skew-aware joins between a large fact table and a lookup table.

The lookup's size is measured first. A small lookup is broadcast, so the fact table is not shuffled.
Otherwise both sides are shuffled, and each hot key is salted into a number of buckets proportional
to its share of the work.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.sizing import SizedDataFrame, measure
from claimwright.storage.scratch import checkpoint, checkpoint_with_metrics

_SLICES_PER_TASK = 4


def _find_hot_keys(facts: DataFrame, keys: Sequence[str], fan_out: int) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket counts.

    The work is split into a fixed number of buckets, which bounds the number of hot keys regardless
    of table size. This makes the result safe to broadcast.
    """
    num_buckets = _SLICES_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_cost = F.pow("count", 1 + fan_out)
    key_counts, metrics = checkpoint_with_metrics(
        facts.groupBy(*keys).count(), work=F.sum(key_cost)
    )
    num_salts = F.least(
        F.ceil(key_cost * num_buckets / (metrics["work"] or 1)), "count"
    )
    return checkpoint(
        key_counts.select(
            F.struct(*keys).alias("_key"), num_salts.alias("_salts")
        ).where("_salts > 1")
    )


@dataclass(frozen=True)
class LookupJoin:
    """A broadcast or salted join strategy, reusable for lookups of equal or smaller size on the same keys.

    ``hot_keys`` is None when the lookup side is broadcast.
    """

    keys: list[str]
    hot_keys: DataFrame | None

    @classmethod
    def choose(
        cls,
        facts: DataFrame,
        lookup: SizedDataFrame,
        keys: Sequence[str],
        fan_out: int = 0,
    ) -> "LookupJoin":
        """Choose a strategy. ``fan_out`` is the number of joins that multiply each fact row by its key's row count."""
        return cls(
            list(keys),
            None if lookup.fits_broadcast else _find_hot_keys(facts, keys, fan_out),
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return the same rows as ``facts.join(lookup, keys, how)`` for inner, left, semi and anti joins."""
        return self.join_each(facts, [(lookup, how)])

    def join_each(
        self, facts: DataFrame, lookups: Sequence[tuple[DataFrame, str]]
    ) -> DataFrame:
        """Join each lookup in order using its own join type, shuffling ``facts`` at most once."""
        if self.hot_keys is None:
            for lookup, how in lookups:
                facts = facts.join(F.broadcast(lookup), self.keys, how)
            return facts
        # Salts are deterministic across task retries. Hashing the partition ID spreads out duplicate rows.
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), "_salts")
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        salted = self._with_salts(facts).select(*facts.columns, salt.alias("_salt"))
        for lookup, how in lookups:
            replicated_lookup = self._with_salts(lookup).select(
                *lookup.columns, exploded_salts.alias("_salt")
            )
            # Force a sort-merge join: the measured size overrides Spark's estimate from compressed files.
            salted = salted.join(
                replicated_lookup.hint("merge"), [*self.keys, "_salt"], how
            )
        return salted.drop("_salt")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_key", F.struct(*self.keys))
        return keyed.join(F.broadcast(self.hot_keys), "_key", "left").fillna(
            {"_salts": 1}
        )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting or salting to handle skew. Null keys never match.

    ``lookup`` is evaluated eagerly, once. If it is too large to broadcast, the keys of ``facts`` need an extra scan.
    """
    sized_lookup = measure(lookup)
    return LookupJoin.choose(facts, sized_lookup, keys).join(
        facts, sized_lookup.rows, how
    )
