"""Best-fit decreasing vector bin packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents and attention cost. Pieces are placed longest first, each
in the sequence that satisfies all three limits and is left with the smallest weighted residual norm. The
pieces are randomly partitioned into groups of bounded size, so each group follows the corpus's length
distribution and is packed by one task, at the cost of about one partially filled sequence per group.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.llm.columns import named
from claimwright.storage.scratch import checkpoint_with_metrics


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, with ``weights`` for the three residuals, each measured as a fraction of its limit.

    ``attention`` limits the sum of squared piece lengths, which is the cost of attention with per-document masking.
    It defaults to the cost of one full-length piece, which adds no constraint. A piece that exceeds the limit
    gets its own sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset. Ties go to the earlier piece and the earlier sequence."""
    limits = np.array(capacity.limits)
    scales = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.minimum(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]), limits
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for piece in np.argsort(-lengths, kind="stable"):
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= lengths[piece])
        best_sequence = num_sequences
        if len(candidates):
            remaining = residuals[:, candidates] - demands[piece, :, None]
            norms = np.where(
                (remaining >= 0).all(axis=0),
                scales @ np.square(remaining, dtype=float),
                np.inf,
            )
            if norms.min() < np.inf:
                best_sequence = candidates[norms.argmin()]
        num_sequences = max(num_sequences, best_sequence + 1)
        sequence_ids[piece], offsets[piece] = (
            best_sequence,
            capacity.tokens - residuals[0, best_sequence],
        )
        residuals[:, best_sequence] -= demands[piece]
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = 20_000,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing the ``sequence_id`` and ``offset`` columns.

    All rows and other columns are preserved. Only ``length`` is read; null counts as 0, and a length above the
    token capacity raises ``ValueError``. Duplicate rows are packed individually, and an empty table returns no
    rows. Each task holds about ``group_pieces`` rows at a time.
    """
    row_struct = F.struct(*map(named, pieces.drop("sequence_id", "offset").columns))
    # Salt by row position because ids may not be unique. The checkpoint keeps the salt stable across task retries.
    salted = pieces.select(
        row_struct.alias("row"),
        F.zeroifnull("length").cast("long").alias("length"),
        F.xxhash64(F.monotonically_increasing_id()).alias("lot"),
    )
    checkpointed, metrics = checkpoint_with_metrics(
        salted, count=F.count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity.tokens:
        raise ValueError(
            f"a piece of {metrics['longest']} tokens does not fit a sequence of {capacity.tokens}"
        )

    def pack_group(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("lot")
        sequence_ids, offsets = pack_best_fit(rows["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": rows["row"],
                "sequence_id": sequence_ids + (group_key[0].as_py() << 32),
                "offset": offsets,
            }
        )

    groups = checkpointed.groupBy(
        F.pmod("lot", F.lit(max(math.ceil(metrics["count"] / group_pieces), 1)))
    )
    schema = (
        StructType([checkpointed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return groups.applyInArrow(pack_group, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence from packed ``tokenize_into_pieces`` output.

    The columns are ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
