"""Join documents to findings about a subset of them, avoiding a shuffle of unmatched documents.

Findings are broadcast if their measured size is small enough. Otherwise their keys go into a fixed-size Bloom
filter, and only the documents that pass it are shuffled. The subsequent join is exact, so false positives
affect run time but not results. The implementation uses only DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.columns import unique_column_name
from claimwright.operators.sizing import measure

# The filter stores up to 2 ** 20 cells of 64 bits, one per row. Each key sets two bits in a single cell.
_BLOOM_INDEX_BITS = 20
# Above this many keys, the false positive rate exceeds 40%.
_MAX_BLOOM_KEYS = 32 << _BLOOM_INDEX_BITS


def _bloom_index_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    mask = F.call_function("shiftleft", one, first_bit).bitwiseOR(
        F.call_function("shiftleft", one, second_bit)
    )
    return F.shiftrightunsigned(key_hash, 64 - _BLOOM_INDEX_BITS), mask


def split_by_bloom_filter(
    documents: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches of ``key`` in the first column of ``keys``."""
    index_col = unique_column_name(documents, "_cell")
    mask_col = unique_column_name(documents, "_bits")
    index, mask = _bloom_index_and_mask(F.col(keys.columns[0]))
    bloom_filter = F.broadcast(
        keys.groupBy(index.alias(index_col)).agg(F.bit_or(mask).alias(mask_col))
    )
    index, mask = _bloom_index_and_mask(key)
    might_contain = (F.col(index_col) == index) & (
        F.col(mask_col).bitwiseAND(mask) == mask
    )
    return documents.join(bloom_filter, might_contain, "left_semi"), documents.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_with_bloom_filter(
    documents: DataFrame, key: Column, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``documents`` to ``findings``, matching ``key`` against the first column of ``findings``.

    That column must have the same type as ``key`` and is dropped from the result. ``how`` is "inner", "left",
    "left_semi" or "left_anti". ``findings`` is evaluated once, eagerly.
    """
    join_key_col = unique_column_name(documents, "_found")
    sized_findings = measure(
        findings.withColumnRenamed(findings.columns[0], join_key_col)
    )

    def join_findings(df: DataFrame, strategy: str) -> DataFrame:
        return df.join(
            sized_findings.rows.hint(strategy), key == F.col(join_key_col), how
        ).drop(join_key_col)

    if sized_findings.fits_broadcast:
        return join_findings(documents, "broadcast")
    if sized_findings.row_count > _MAX_BLOOM_KEYS:
        return join_findings(documents, "merge")
    candidates, unmatched = split_by_bloom_filter(documents, key, sized_findings.rows)
    if how in ("inner", "left_semi"):
        return join_findings(candidates, "merge")
    null_columns = (
        [F.lit(None) for _ in sized_findings.rows.columns[1:]] if how == "left" else []
    )
    return join_findings(candidates, "merge").union(
        unmatched.select("*", *null_columns)
    )
