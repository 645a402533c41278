"""Corpus-wide line deduplication, by exact match or within an edit distance threshold.

Lines within ``k`` edits of each other become equal once at most ``k`` tokens are deleted from each. Every
such deletion variant is hashed together with its gap positions, so all lines that share a key are within
the threshold of each other. Each line is compared only with the key's earliest line, not with every other.

Variants are numerous, so they are generated only for candidate lines. If a line is split into ``k + 1``
pieces, at least one is unchanged by ``k`` edits, so a near duplicate must share a piece with another line.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from claimwright.llm.batches import flat_map, per_row
from claimwright.llm.columns import text_key, unique_column_name
from claimwright.llm.findings import join_with_bloom_filter
from claimwright.operators.lookup import join_lookup
from claimwright.operators.sizing import broadcast_if_small
from claimwright.storage.scratch import checkpoint

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class EditThreshold:
    """Threshold for duplicate lines: at most ``max_edits`` insertions, deletions or substitutions of a ``unit``.

    ``unit`` is "word" or "character". Lines shorter than ``min_length`` units must match exactly, because one
    edit changes too much of them. A line of n units has about ``(2n) ** max_edits`` variants.
    """

    max_edits: int = 1
    unit: str = "word"
    min_length: int = 8

    def __post_init__(self) -> None:
        if self.unit not in ("word", "character") or self.max_edits < 0:
            raise ValueError(
                "edits are of a word or a character, and their bound is not negative"
            )

    def tokens(self, line: str) -> list[bytes]:
        """Split a line into words or characters, treating each run of ASCII whitespace as one separator."""
        words = line.encode().split()
        return (
            words
            if self.unit == "word"
            else [character.encode() for character in b" ".join(words).decode()]
        )


def edit_distance(left: Sequence, right: Sequence, limit: int) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds the limit."""
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return min(abs(len(left) - len(right)), limit + 1)
    if limit == 0:
        return 1
    return 1 + min(
        edit_distance(left[mismatch + a :], right[mismatch + b :], limit - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


class _LineHasher:
    """Callable that yields the line number, digest and piece hashes of each non-blank line in a text."""

    def __init__(self, threshold: EditThreshold):
        self._bound = threshold
        self._pieces: dict[int, list[tuple[slice, int]]] = {}

    def _piece_places(self, length: int) -> Iterator[tuple[slice, int]]:
        """Yield each slice that could match a piece of an equal-length or shorter line, with the piece's hash seed."""
        max_edits = self._bound.max_edits
        for other_length in range(
            max(length - max_edits, self._bound.min_length), length + 1
        ):
            for piece_index in range(max_edits + 1):
                start = other_length * piece_index // (max_edits + 1)
                end = other_length * (piece_index + 1) // (max_edits + 1)
                # At least one unchanged piece has no more edits than pieces on each side, which bounds its shift.
                for shift in range(-piece_index, piece_index + 1):
                    if abs(length - other_length - shift) <= max_edits - piece_index:
                        yield slice(
                            max(start + shift, 0), max(end + shift, 0)
                        ), other_length * (max_edits + 1) + piece_index

    def __call__(self, text: str | None) -> Iterator[tuple[int, bytes, list[int]]]:
        for line_number, line in enumerate((text or "").split("\n")):
            if tokens := self._bound.tokens(line):
                if (piece_slices := self._pieces.get(len(tokens))) is None:
                    piece_slices = self._pieces[len(tokens)] = list(
                        self._piece_places(len(tokens))
                    )
                piece_hashes = [
                    xxh3_64_intdigest(b" ".join(tokens[span]), seed) - _SIGN_BIT
                    for span, seed in piece_slices
                ]
                yield line_number, xxh3_128_digest(b" ".join(tokens)), piece_hashes


def hash_deletion_variants(tokens: list[bytes], num_gaps: int) -> Iterator[np.ndarray]:
    """Yield batches of hashes for all variants of a line with ``num_gaps`` gaps, each deleting at most one token."""
    num_tokens = len(tokens)
    powers = np.full(num_tokens + num_gaps + 2, _HASH_BASE)
    powers[0] = 1
    powers = powers.cumprod()
    # A sentinel token distinguishes a trailing gap from no gap. prefix_hashes[i] covers the first i tokens.
    token_hashes = np.fromiter(map(xxh3_64_intdigest, [*tokens, b""]), dtype=np.uint64)
    prefix_hashes = np.zeros(num_tokens + 2, dtype=np.uint64)
    np.cumsum(token_hashes * powers[: num_tokens + 1], out=prefix_hashes[1:])

    def extend_variant(
        base_hash: np.uint64, start: int, shift: int, remaining_gaps: int
    ) -> Iterator[np.ndarray]:
        partial_hashes = (
            base_hash + (prefix_hashes[start:-1] - prefix_hashes[start]) * powers[shift]
        )
        if remaining_gaps == 1:
            with_deletion = (
                partial_hashes[:-1]
                + (prefix_hashes[-1] - prefix_hashes[start + 1 : -1]) * powers[shift]
            )
            without_deletion = (
                partial_hashes
                + (prefix_hashes[-1] - prefix_hashes[start:-1]) * powers[shift + 1]
            )
            yield np.concatenate([with_deletion, without_deletion]).view(np.int64)
            return
        for position, partial_hash in enumerate(partial_hashes, start):
            yield from extend_variant(
                partial_hash, position, shift + 1, remaining_gaps - 1
            )
            if position < num_tokens:
                yield from extend_variant(
                    partial_hash, position + 1, shift, remaining_gaps - 1
                )

    return extend_variant(np.uint64(0), 0, 0, num_gaps)


def _link_to_first_occurrence(lines: DataFrame, key: str) -> DataFrame:
    """Pair each repeat of a key (``place``) with that key's first occurrence (``earlier``)."""
    first_occurrences = lines.groupBy(key).agg(
        F.min("place").alias("earlier"), F.count("*").alias("lines")
    )
    duplicates = join_lookup(
        lines, first_occurrences.where("lines > 1").drop("lines"), [key]
    )
    return duplicates.where("earlier < place").select("place", "earlier")


def _find_candidate_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``place`` and ``content`` for the first occurrence of each line sharing a piece with a different line."""
    pieces = lines.select(
        "*", F.xxhash64("digest").alias("line_hash"), F.explode("pieces").alias("piece")
    )
    shared_pieces = (
        pieces.groupBy("piece")
        .agg((F.min("line_hash") < F.max("line_hash")).alias("shared"))
        .where("shared")
    )
    candidates = join_lookup(
        pieces, shared_pieces.select("piece"), ["piece"], "left_semi"
    )
    first_occurrences = candidates.groupBy("digest").agg(F.min("place").alias("place"))
    lines_by_document = (
        first_occurrences.select("place.*")
        .groupBy("document")
        .agg(F.collect_list("line").alias("numbers"))
    )
    candidate_texts = join_with_bloom_filter(
        texts, F.col("document"), lines_by_document
    )

    def extract_lines(text: str, line_numbers: list[int]) -> list[tuple[int, str]]:
        text_lines = text.split("\n")
        return [(line_number, text_lines[line_number]) for line_number in line_numbers]

    candidate_lines = flat_map(
        candidate_texts,
        ["text", "numbers"],
        per_row(extract_lines),
        "line int, content string",
        ["document"],
    )
    return candidate_lines.select(
        F.struct("document", "line").alias("place"), "content"
    )


def _find_near_duplicates(
    texts: DataFrame, lines: DataFrame, threshold: EditThreshold
) -> DataFrame:
    def generate_variants(content: str) -> Iterator[tuple[np.ndarray]]:
        return zip(
            hash_deletion_variants(threshold.tokens(content), threshold.max_edits)
        )

    def verify_pair(content: str, original: str) -> list[tuple[int]]:
        distance = edit_distance(
            threshold.tokens(content), threshold.tokens(original), threshold.max_edits
        )
        return [(distance,)] if distance <= threshold.max_edits else []

    candidates = checkpoint(_find_candidate_lines(texts, lines))
    variants = flat_map(
        candidates,
        ["content"],
        per_row(generate_variants),
        "variants array<long>",
        ["place"],
    )
    pairs = _link_to_first_occurrence(
        variants.select("place", F.explode("variants").alias("variant")), "variant"
    ).distinct()
    later_lines = candidates.join(broadcast_if_small(pairs), "place")
    content_pairs = join_lookup(
        later_lines, candidates.toDF("earlier", "original"), ["earlier"]
    )
    verified = flat_map(
        content_pairs,
        ["content", "original"],
        per_row(verify_pair),
        "distance int",
        ["place", "earlier"],
    )
    earliest_match = F.min(F.struct("earlier", "distance")).alias("first")
    return verified.groupBy("place").agg(earliest_match).select("place", "first.*")


def _find_duplicates(documents: DataFrame, threshold: EditThreshold) -> DataFrame:
    texts = documents.select(text_key().alias("document"), "text")
    schema = "line int, digest binary, pieces array<long>"
    hashed_lines = checkpoint(
        flat_map(texts, ["text"], per_row(_LineHasher(threshold)), schema, ["document"])
    )
    lines = hashed_lines.select(
        F.struct("document", "line").alias("place"), "digest", "pieces"
    )
    exact_matches = _link_to_first_occurrence(
        lines.drop("pieces"), "digest"
    ).withColumn("distance", F.lit(0))
    return (
        exact_matches.unionByName(_find_near_duplicates(texts, lines, threshold))
        if threshold.max_edits
        else exact_matches
    )


def find_duplicate_lines(
    documents: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return the lines that ``remove_duplicate_lines`` removes, each with the earlier line it duplicates.

    The columns are ``doc_id``, ``line`` (zero-based), ``earlier_doc_id``, ``earlier_line`` and ``distance``.
    The earlier line is the first exact match if there is one, otherwise the first line within the threshold.
    """
    return _find_duplicates(documents, threshold).selectExpr(
        "place.document.doc_id AS doc_id",
        "place.line AS line",
        "earlier.document.doc_id AS earlier_doc_id",
        "earlier.line AS earlier_line",
        "distance",
    )


def remove_duplicate_lines(
    documents: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    count_column: str = "removed_lines",
) -> DataFrame:
    """Remove each line of ``text`` that is within the threshold of an earlier line, keeping all rows and columns.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position; texts that share an
    id are ordered by their hash. Blank lines and null texts are preserved, and a text with every line removed
    becomes empty. Duplicate rows count as one document and get the same result. The number of removed lines is
    written to ``count_column``, replacing any existing column of that name.
    """
    removed_col = unique_column_name(documents, "_gone")
    removals = (
        _find_duplicates(documents, threshold)
        .select("place.*")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("line")))
    )
    joined = join_with_bloom_filter(
        documents, text_key(), removals.toDF("document", removed_col), "left"
    )
    # Copying the slices between removed lines takes linear time, regardless of how many are removed.
    retained_lines = F.expr(f"""
        transform(array(split(text, '\\n')), lines -> flatten(zip_with(
            array_prepend({removed_col}, -1), array_append({removed_col}, size(lines)),
            (previous, next) -> slice(lines, previous + 2, next - previous - 1))))[0]
    """)
    has_removals = F.col(removed_col).isNotNull()
    text = F.when(has_removals, F.array_join(retained_lines, "\n")).otherwise(
        F.col("text")
    )
    return joined.withColumns(
        {
            "text": text,
            count_column: F.when(has_removals, F.size(removed_col)).otherwise(0),
        }
    ).drop(removed_col)
