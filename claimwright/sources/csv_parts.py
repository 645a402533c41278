"""Splitting of arbitrarily large CSV files into parts aligned on record boundaries.

Spark splits text files at line breaks, but whether a break falls inside a quoted field depends on the preceding
text. Lines are therefore grouped into blocks, and each block is scanned for both initial states: outside and
inside quotes. A window over those results, one row per block, resolves each block's actual initial state. If a
block starts inside quotes, the remainder of that record is moved to the part in which the record started.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.running import preceding_rows_window
from claimwright.operators.sizing import broadcast_if_small
from claimwright.sources.csv_files import QUOTED_FIELD_PATTERN
from claimwright.storage.scratch import checkpoint

# Matches a quoted field, or a literal quote that does not open a field.
_QUOTING_PATTERN = rf'(?<![^,\n]){QUOTED_FIELD_PATTERN}|(?<=[^,\n])"'
_BALANCED_QUOTES_PATTERN = rf'\A(?:{_QUOTING_PATTERN}|[^"]++)*+\z'
_FIRST_RECORD_PATTERN = rf'\A(?:{_QUOTING_PATTERN}|[^"\n]++)*+\n'


def _concat_in_order(order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], ""
    )


def _find_continuation_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks that start inside a quoted field.

    ``owner`` is the block in which the record started. ``owed`` is the number of leading characters that
    complete the record, or null if the whole block belongs to it.
    """
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    quote_states = blocks.select(
        "file",
        "block",
        (~F.col("text").rlike(_BALANCED_QUOTES_PATTERN))
        .cast("int")
        .alias("open_from_outside"),
        (~quote_prefixed_text.rlike(_BALANCED_QUOTES_PATTERN))
        .cast("int")
        .alias("open_from_inside"),
        quote_prefixed_text.rlike(rf"\A{QUOTED_FIELD_PATTERN}").alias("closes"),
        (
            F.length(F.regexp_substr(quote_prefixed_text, F.lit(_FIRST_RECORD_PATTERN)))
            - 1
        ).alias("owed"),
    )
    preceding_window = preceding_rows_window(["file"], ["block"])
    remaining_window = Window.partitionBy("file").orderBy(F.desc("block"))
    # A block preserves the quote state, toggles it, or resets it to a fixed value. Only toggles since the last reset count.
    toggle_count = F.count_if(
        F.col("open_from_outside") > F.col("open_from_inside")
    ).over(preceding_window)
    last_reset = F.expr(
        "last(IF(open_from_outside = open_from_inside, open_from_outside + flips, NULL), true)"
    )
    # An unterminated quote is treated as a literal.
    starts_in_quotes = (
        (F.zeroifnull(last_reset.over(preceding_window)) + F.col("flips")) % 2 == 1
    ) & F.max("closes").over(remaining_window)
    record_start_block = F.expr(
        "max(IF(NOT inside OR owed IS NOT NULL, block, NULL))"
    ).over(preceding_window)
    resolved_blocks = (
        quote_states.withColumn("flips", toggle_count)
        .withColumn("inside", starts_in_quotes)
        .withColumn("owner", record_start_block)
    )
    return resolved_blocks.where("inside").select("file", "block", "owner", "owed")


def split_on_record_boundaries(
    lines: DataFrame, file_metadata: Column, lines_per_block: int
) -> DataFrame:
    """Split files into parts of about ``lines_per_block`` lines without breaking records.

    Each row has the fields of the ``file_metadata`` struct, a sortable ``part`` key and a ``body``.
    ``lines`` must come directly from Spark's text reader, with a line feed as the only line separator.
    If every file fits in one part, the files are returned whole, without a ``part`` column.
    """
    numbered_lines = lines.select(
        file_metadata.alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        # These IDs are stable across task retries because splits are reread in the same order.
        F.monotonically_increasing_id().alias("number"),
        F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("text"),
    )
    block_key = F.expr(
        f"struct(split_start, number div {lines_per_block} AS stretch) AS block"
    )
    blocks = checkpoint(
        numbered_lines.groupBy("file", block_key).agg(
            _concat_in_order("number").alias("text")
        )
    )
    if blocks.groupBy("file").count().where("count > 1").isEmpty():
        return blocks.selectExpr("file.*", "text AS body")
    fragments_expr = """inline(CASE
        WHEN owner IS NULL THEN array(struct(block AS part, text))
        WHEN owed IS NULL THEN array(struct(owner AS part, text))
        ELSE array(
            struct(owner AS part, left(text, owed) AS text), struct(block AS part, substring(text, owed + 1) AS text))
    END)"""
    annotated_blocks = blocks.join(
        broadcast_if_small(_find_continuation_blocks(blocks)), ["file", "block"], "left"
    )
    parts = annotated_blocks.selectExpr("file", "block", fragments_expr).groupBy(
        "file", "part"
    )
    return parts.agg(_concat_in_order("block").alias("body")).select(
        "file.*", "part", "body"
    )
