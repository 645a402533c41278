"""Detect benchmark contamination in training documents, including edited or partly paraphrased copies.

Uses seed-and-extend matching, with the benchmark items' word n-grams as seeds. One pass finds and counts the
seeds in the corpus, items are joined to documents on their rarest seeds, and Smith-Waterman alignment of the
passages around those seeds verifies each candidate. Seeds are ranked by frequency within each item, so an item
that leaked into a third of the corpus is still detected.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from claimwright.llm.batches import flat_map, per_row
from claimwright.llm.columns import text_key
from claimwright.llm.findings import join_with_bloom_filter
from claimwright.operators.lookup import join_lookup
from claimwright.operators.sizing import SizedDataFrame, measure
from claimwright.storage.scratch import checkpoint

MATCH, MISMATCH, GAP = 2, -1, -1

_WORD = re.compile(r"\w+")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIN_SEEDS_PER_CANDIDATE = 2
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for treating a passage as a copy of a benchmark item.

    The alignment must reach ``min_score`` times the score of an exact copy, or the score of ``passage_words``
    verbatim words. The default allows a third of the words to be replaced. Regardless of the rest of the corpus,
    a copy is guaranteed to be aligned if it retains at least two of the item's distinct seeds and either
    ``min_seed_share`` of them or as many as a passage of ``passage_words`` words contains.
    """

    seed_words: int = 3
    min_seed_share: float = 0.15
    min_score: float = 0.5
    passage_words: int = 20


class Alignment(NamedTuple):
    """A local alignment's score and its word span in the passage, from ``start`` to ``end`` (exclusive)."""

    score: int
    start: int
    end: int


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of two token sequences, using memory linear in the passage length."""
    # Each cell packs its score into the high 32 bits and its alignment's start offset into the low 32 bits.
    score_unit = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * score_unit)
    row, best = initial_row, Alignment(0, 0, 0)
    for token in item:
        cells = np.maximum(initial_row, row + GAP * score_unit)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == token, MATCH * score_unit, MISMATCH * score_unit),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), score_unit)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def _hash_tokens(text: str | None) -> np.ndarray:
    words = " ".join(_WORD.findall(text or "")).casefold().encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram, indexed by its starting token."""
    count = max(len(tokens) - ngram_size + 1, 0)
    hashes = tokens[:count]
    for shift in range(1, ngram_size):
        hashes = hashes * _HASH_BASE + tokens[shift : shift + count]
    return hashes.view(np.int64)


def _build_seed_filter(seeds: SizedDataFrame) -> np.ndarray:
    """Build a bitmap of at most 32 MB with a bit set for each seed. The later join removes false positives."""
    num_bits = min(
        1 << (max(seeds.row_count, 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    seeds_by_cell = seeds.rows.groupBy(
        F.expr(f"shiftright(seed & {num_bits - 1}, 6) AS cell")
    )
    cell_masks = seeds_by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, dtype=np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _find_seed_hits(
    texts: DataFrame, item_seeds: SizedDataFrame, seed_words: int
) -> DataFrame:
    """Return a (``document``, ``seed``) row for each distinct n-gram in a document that passes the seed filter."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds)
    )

    def find_hits(text: str | None) -> list[tuple[np.ndarray]]:
        seeds = _hash_ngrams(_hash_tokens(text), seed_words)
        bitmap = broadcast_filter.value
        hits = seeds[
            (bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63)) & 1 == 1
        ]
        return [(np.unique(hits),)] if len(hits) else []

    document_hits = checkpoint(
        flat_map(texts, ["text"], per_row(find_hits), "seeds array<long>", ["document"])
    )
    return document_hits.select("document", F.explode("seeds").alias("seed"))


def _select_rare_seeds(
    item_seeds: DataFrame, hits: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Prune each item's most frequent seeds, keeping enough to meet the recall guarantee of ``criteria``."""
    frequencies = hits.groupBy("seed").agg(F.count("*").alias("documents"))
    seed_frequencies = join_lookup(item_seeds, frequencies, ["seed"])
    frequency_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("documents"), "seed")
    )
    seeds_per_passage = criteria.passage_words - criteria.seed_words + 1
    min_overlap = F.least(
        F.ceil(F.col("seed_count") * criteria.min_seed_share), F.lit(seeds_per_passage)
    )
    rare_seeds = seed_frequencies.withColumn("commonness", frequency_rank).where(
        F.col("commonness") > min_overlap - _MIN_SEEDS_PER_CANDIDATE
    )
    return rare_seeds.select(
        "seed",
        "item",
        F.least("seed_count", F.lit(_MIN_SEEDS_PER_CANDIDATE)).alias("needed"),
    )


def _find_best_alignment(
    item: np.ndarray, tokens: np.ndarray, seed_starts: np.ndarray
) -> Alignment:
    """Return the best alignment near the seeds, using windows wide enough for any positive-scoring alignment."""
    max_span = len(item) * (1 + MATCH // -GAP)
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        seed_starts, np.flatnonzero(np.diff(seed_starts) > 2 * max_span) + 1
    ):
        offset = max(int(cluster[0]) - max_span, 0)
        alignment = smith_waterman(item, tokens[offset : cluster[-1] + max_span])
        if alignment.score > best.score:
            best = Alignment(
                alignment.score, offset + alignment.start, offset + alignment.end
            )
    return best


def _align_candidates(
    text: str, candidates: list[dict], criteria: ContaminationCriteria
) -> Iterator[tuple]:
    tokens = _hash_tokens(text)
    words = list(_WORD.finditer(text))
    seeds = _hash_ngrams(tokens, criteria.seed_words)
    for candidate in candidates:
        item = _hash_tokens(candidate["item_text"])
        best = _find_best_alignment(
            item, tokens, np.flatnonzero(np.isin(seeds, candidate["seeds"]))
        )
        if best.score >= MATCH * min(
            criteria.min_score * len(item), criteria.passage_words
        ):
            start = words[best.start].start()
            end = words[best.end - 1].end()
            yield candidate["item_id"], best.score / (
                MATCH * len(item)
            ), start, end, text[start:end]


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    def extract_distinct_seeds(text: str | None) -> list[tuple[int, int]]:
        seeds = np.unique(
            _hash_ngrams(_hash_tokens(text), criteria.seed_words)
        ).tolist()
        return [(seed, len(seeds)) for seed in seeds]

    texts = documents.select(text_key().alias("document"), "text")
    items = benchmark.select(
        text_key("item_id").alias("item"), F.col("text").alias("item_text")
    ).distinct()
    item_seeds = measure(
        flat_map(
            items,
            ["item_text"],
            per_row(extract_distinct_seeds),
            "seed long, seed_count int",
            ["item"],
        )
    )
    hits = _find_seed_hits(texts, item_seeds, criteria.seed_words)
    candidate_pairs = (
        join_lookup(hits, _select_rare_seeds(item_seeds.rows, hits, criteria), ["seed"])
        .groupBy("document", "item", "needed")
        .agg(F.collect_set("seed").alias("seeds"))
        .where("size(seeds) >= needed")
    )
    candidates = (
        join_lookup(candidate_pairs, items, ["item"])
        .groupBy("document")
        .agg(
            F.collect_list(F.struct("item.item_id", "item_text", "seeds")).alias(
                "candidates"
            )
        )
    )
    candidate_documents = join_with_bloom_filter(texts, F.col("document"), candidates)
    schema = "item_id long, score double, start long, end long, passage string"
    return flat_map(
        candidate_documents,
        ["text", "candidates"],
        per_row(partial(_align_candidates, criteria=criteria)),
        schema,
        ["document"],
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row for each match between a document row and a ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``score`` (1 for a verbatim copy), and the best-aligned
    ``passage`` with its ``start`` and ``end`` code point offsets. Matching ignores case and punctuation. Null
    texts, texts shorter than a seed and empty tables produce no matches. Null IDs are reported as null,
    benchmark items are deduplicated, and other columns are ignored.
    """
    matches = _match_benchmark_items(documents, benchmark, criteria)
    return matches.select(
        "document.doc_id", "item_id", "score", "start", "end", "passage"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return join_with_bloom_filter(
        documents,
        text_key(),
        _match_benchmark_items(documents, benchmark, criteria).select("document"),
        "left_anti",
    )
