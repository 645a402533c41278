"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

Centroids are fitted on a bounded sample. Each vector is assigned to its nearest list, or to several if it lies
on a boundary. A query traverses the centroid graph and probes the lists within a ratio of the nearest centroid's
distance. The ratio needed for a given recall depends on the number and distribution of the vectors, so it is
calibrated when the index is built. To avoid task skew in dense regions, long lists and their queries are split
into blocks, all of which are searched. Duplicate vectors tie, so only those that can win the tie-break are compared.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.llm.batches import collect_sample, flat_map, map_slices
from claimwright.llm.centroids import (
    fit_balanced_centroids,
    build_centroid_graph,
    assign_posting_lists,
    select_probe_lists,
    min_probe_ratio,
    l2_normalize,
)
from claimwright.storage.scratch import checkpoint

_SAMPLES_PER_LIST = 4
_ROUNDING_TOLERANCE = 1e-12
_RESCORE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class RecallTarget:
    """Target recall at ``k``, calibrated using up to ``max_trials`` indexed vectors as queries."""

    recall: float = 0.97
    k: int = 5
    max_trials: int = 256


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index for approximate nearest neighbour search.

    ``postings`` holds each ``vec_id`` and ``embedding`` with its ``lists``. ``head`` holds the centroids and their
    graph. ``min_lists`` and ``distance_ratio`` are the search settings that meet the index's recall target.
    """

    postings: DataFrame
    head: Broadcast
    dimensions: int
    min_lists: int
    distance_ratio: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    has_valid_norm = F.nanvl(F.log(squared_norm), F.lit(math.inf)) < math.inf
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & has_valid_norm
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def _with_posting_lists(
    vectors: DataFrame, select_lists: Callable[[np.ndarray], Iterable[np.ndarray]]
) -> DataFrame:
    def assign_batch(embeddings: pa.Array) -> list[list[tuple]]:
        return [
            [(list_ids.astype(np.int32),)]
            for list_ids in select_lists(l2_normalize(_to_matrix(embeddings)))
        ]

    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return checkpoint(
        flat_map(
            deduplicated,
            ["embedding"],
            assign_batch,
            "lists array<int>",
            ["vec_id", "embedding"],
        )
    )


def _find_ground_truth_lists(
    postings: DataFrame, query_ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> DataFrame:
    """Return each query's index (``trial``) with the ``lists`` of its ``k`` exact nearest neighbours, in one scan."""

    def find_nearest(
        vec_ids: pa.Array, embeddings: pa.Array, list_ids: pa.Array
    ) -> Iterator[list]:
        similarities = unit_vectors @ l2_normalize(_to_matrix(embeddings)).T
        count = min(k + 1, len(vec_ids))
        rows = np.repeat(np.arange(len(query_ids)), count)
        columns = np.argpartition(-similarities, count - 1)[:, :count].ravel()
        not_self = query_ids[rows] != vec_ids.to_numpy()[columns]
        rows, columns = rows[not_self], columns[not_self]
        yield [
            rows,
            vec_ids.take(columns),
            similarities[rows, columns],
            list_ids.take(columns),
        ]

    candidates = map_slices(
        postings,
        find_nearest,
        "trial long, vec_id long, score double, lists array<int>",
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("trial", "lists")
    )


def _calibrate_distance_ratio(
    postings: DataFrame,
    sample: pa.Table,
    centroids: np.ndarray,
    min_lists: int,
    target: RecallTarget,
) -> float:
    if len(centroids) <= min_lists:
        return 1.0
    trial_queries = sample.slice(0, target.max_trials)
    unit_vectors = l2_normalize(_to_matrix(trial_queries["embedding"]))
    ground_truth = _find_ground_truth_lists(
        postings, trial_queries["vec_id"].to_numpy(), unit_vectors, target.k
    ).collect()
    ratios = [
        min_probe_ratio(unit_vectors[trial], list_ids, centroids, min_lists)
        for trial, list_ids in ground_truth
    ]
    return float(np.quantile(ratios, target.recall, method="higher"))


def build_index(
    vectors: DataFrame,
    list_size: int = 128,
    max_replicas: int = 4,
    boundary_ratio: float = 1.15,
    max_sample_rows: int = 65_536,
    target: RecallTarget = RecallTarget(),
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` of every valid row; other columns are ignored.

    Rows with a null id are skipped, as are vectors that are null, zero, not of the most common dimension, or
    contain null or non-finite components. Centroids are fitted on at most ``max_sample_rows`` vectors and capped
    at a quarter of the sample size to bound the broadcast; once the cap is reached, lists exceed ``list_size``.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
    sample = collect_sample(valid_vectors, "vec_id", max_sample_rows)
    unit_vectors = l2_normalize(
        _to_matrix(sample["embedding"]) if len(sample) else np.ones((1, dimensions))
    )
    num_lists = max(
        min(math.ceil(num_vectors / list_size), len(sample) // _SAMPLES_PER_LIST), 1
    )
    centroids = fit_balanced_centroids(unit_vectors, num_lists)
    centroid_index = vectors.sparkSession.sparkContext.broadcast(
        (centroids, build_centroid_graph(centroids))
    )
    postings = _with_posting_lists(
        valid_vectors,
        lambda batch: assign_posting_lists(
            batch, centroid_index.value[0], max_replicas, boundary_ratio
        ),
    )
    # Without a minimum, a query that happens to lie close to one centroid would probe only that list.
    min_lists = math.ceil(2 * math.sqrt(num_lists))
    distance_ratio = _calibrate_distance_ratio(
        postings, sample, centroids, min_lists, target
    )
    return VectorIndex(postings, centroid_index, dimensions, min_lists, distance_ratio)


def _top_k_in_block(
    queries: pa.Table, postings: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not queries.num_rows or not postings.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = postings["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])
    posting_matrix = _to_matrix(postings["embedding"])
    similarities = l2_normalize(query_matrix) @ l2_normalize(posting_matrix).T
    if skip_own_id:
        similarities[query_ids[:, None] == vec_ids] = -np.inf
    kth_index = max(len(vec_ids) - k, 0)
    cutoff = (
        np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None], -1
        )
        - _ROUNDING_TOLERANCE
    )
    rows, columns = np.nonzero(similarities >= cutoff)
    # Rounding in a matrix product depends on position. Rescore candidates pairwise so equal vectors tie exactly.
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _RESCORE_BATCH_SIZE):
        batch = slice(start, start + _RESCORE_BATCH_SIZE)
        scores[batch] = (
            query_matrix[rows[batch]] * posting_matrix[columns[batch]]
        ).sum(axis=1)
    scores /= (
        np.linalg.norm(query_matrix, axis=1)[rows]
        * np.linalg.norm(posting_matrix, axis=1)[columns]
    )
    top_k = np.lexsort((vec_ids[columns], -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": vec_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def limit_duplicate_embeddings(postings: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest-id rows per ``embedding``. Each task also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        postings.withColumn("copy", row_number)
        .where(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _explode_posting_lists(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", "embedding", F.explode("lists").alias("list"))


def _replicate_to_blocks(
    vectors: DataFrame, block_counts: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Salt one side of each list into blocks, and replicate its rows to every block of the other side."""
    salted = _explode_posting_lists(vectors).join(F.broadcast(block_counts), "list")
    salted = salted.withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salt_col))
    salted = salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
    )
    return salted.select("list", "query_block", "posting_block", "vec_id", "embedding")


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    distance_ratio: float | None = None,
    min_lists: int | None = None,
    skip_own_id: bool = True,
    block_rows: int = 1536,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid query.

    The columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. The score is the double-precision
    cosine similarity of the original vectors, with ties broken by lowest id. A query probes every list within
    ``distance_ratio`` of its nearest, and at least ``min_lists`` lists; both default to the index's settings.
    Queries are deduplicated by id, keeping the minimum embedding. An empty index or query table returns no rows.
    """
    centroid_index, min_lists, distance_ratio = (
        index.head,
        min_lists or index.min_lists,
        distance_ratio or index.distance_ratio,
    )
    probes = _with_posting_lists(
        _filter_valid_vectors(queries).where(F.size("embedding") == index.dimensions),
        lambda batch: (
            select_probe_lists(vector, *centroid_index.value, min_lists, distance_ratio)
            for vector in batch
        ),
    )

    def count_blocks(vectors: DataFrame, output_col: str) -> DataFrame:
        return (
            _explode_posting_lists(vectors)
            .groupBy("list")
            .agg(F.ceil(F.count("*") / block_rows).alias(output_col))
        )

    def search_block(query_block: pa.Table, posting_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, posting_block, k, skip_own_id)

    # Duplicates beyond the first k + 1 cannot reach the top k, even if the self-match is skipped, so results are unchanged.
    postings = checkpoint(limit_duplicate_embeddings(index.postings, k + 1))
    # One row per list, so this broadcast is smaller than the centroids.
    block_counts = checkpoint(
        count_blocks(probes, "query_block").join(
            count_blocks(postings, "posting_block"), "list"
        )
    )
    block_keys = ("list", "query_block", "posting_block")
    query_groups = _replicate_to_blocks(
        probes, block_counts, "query_block", "posting_block"
    ).groupBy(*block_keys)
    posting_groups = _replicate_to_blocks(
        postings, block_counts, "posting_block", "query_block"
    ).groupBy(*block_keys)
    candidates = query_groups.cogroup(posting_groups).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def measure_recall(index: VectorIndex, queries: DataFrame, **settings) -> float:
    """Return the recall of ``search`` for the queries, or 1 if they have no true neighbours.

    The ground truth comes from a blockwise brute-force search over all vectors, so keep the query set small.
    """
    exact_index = build_index(index.postings, list_size=sys.maxsize, max_sample_rows=1)
    join_keys = ["query_id", "vec_id"]
    ground_truth = search(exact_index, queries, **settings).select(*join_keys)
    joined = ground_truth.join(search(index, queries, **settings), join_keys, "left")
    num_found, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return num_found / num_expected if num_expected else 1.0
