"""Near-duplicate detection with SimHash, using deletion-variant signatures to generate candidates.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one
segment differs by at most one bit. Each segment is therefore indexed both exactly and once per bit with
that bit as a wildcard, and only fingerprints that share a variant are compared. Oversized buckets are split
recursively on the bits outside their segment, without losing any matches. Exact duplicates are collapsed
first, and each bucket emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimwright.llm.batches import flat_map, per_row
from claimwright.llm.components import connected_components
from claimwright.llm.findings import join_with_bloom_filter
from claimwright.operators.frames import union_all
from claimwright.operators.lookup import join_lookup
from claimwright.operators.sizing import broadcast_if_small
from claimwright.storage.scratch import checkpoint, checkpoint_with_metrics

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
# Stop splitting at this many remaining bits, since a bucket can then hold only a few distinct fingerprints.
_MIN_SPLIT_BITS = 8


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed long: the bitwise majority of its word shingle hashes."""
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), dtype=np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _bitmask_sql(bits: int) -> str:
    """Format a bitmask as a signed SQL long literal."""
    return f"{bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)}L"


def _explode_variants(
    candidates: DataFrame, bit_width: int, num_segments: int
) -> DataFrame:
    """Assign each candidate to one bucket per variant of the ``bit_width`` bits in its ``rest`` column.

    ``sides`` is a bitmask with one flag per value of the wildcard bit. Variants without a wildcard set both.
    """
    variant_structs = []
    for start, end in pairwise(
        bit_width * i // num_segments for i in range(num_segments + 1)
    ):
        segment_mask = (1 << end) - (1 << start)
        lower_mask = (1 << start) - 1
        upper_mask = (1 << bit_width) - (1 << end)
        for wildcard in (0, *(1 << bit for bit in range(start, end))):
            masks = ", ".join(
                map(
                    _bitmask_sql,
                    (segment_mask ^ wildcard, wildcard, lower_mask, upper_mask),
                )
            )
            variant_structs.append(f"struct({masks}, {end - start})")
    exploded = candidates.selectExpr(
        "*",
        f"inline(array({', '.join(variant_structs)})) AS (fixed, wildcard, below, above, bits)",
    )
    return exploded.selectExpr(
        "xxhash64(bucket, fixed, rest & fixed) AS bucket",
        "fingerprint",
        "(rest & below) | shiftrightunsigned(rest & above, bits) AS rest",
        "CASE WHEN wildcard = 0 THEN 3 WHEN (rest & wildcard) = 0 THEN 1 ELSE 2 END AS sides",
    )


def _find_spanning_edges(
    fingerprints: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Check Hamming distances in one bucket and pair each fingerprint with the smallest in its component."""
    unvisited = np.sort(np.array(fingerprints, dtype=np.int64))
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64))
                <= max_distance
            )
            neighbors = unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
            frontier += neighbors
            yield from zip(repeat(root), neighbors)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` longs.

    The edges form the same connected components as all pairs within ``max_distance`` would. Buckets larger
    than ``max_bucket_size`` are split again, which does not affect the components.
    """
    if not 0 <= max_distance < 2 * _MIN_SPLIT_BITS:
        raise ValueError(f"max_distance must be from 0 to {2 * _MIN_SPLIT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    bit_width = _FINGERPRINT_BITS
    small_bucket_dfs = []
    candidates = fingerprints.selectExpr(
        "0L AS bucket", "fingerprint", "fingerprint AS rest"
    )
    while True:
        variants = _explode_variants(candidates, bit_width, num_segments)
        bit_width -= bit_width // num_segments
        # Skip buckets whose members all agree on the wildcard bit; the exact-segment bucket covers them.
        buckets = variants.groupBy("bucket").agg(
            F.count("*").alias("size"), F.bit_or("sides").alias("sides")
        )
        candidate_buckets, metrics = checkpoint_with_metrics(
            buckets.where("size > 1 AND sides = 3").drop("sides"), most=F.max("size")
        )
        candidates = join_lookup(variants.drop("sides"), candidate_buckets, ["bucket"])
        if (metrics["most"] or 0) <= max_bucket_size or bit_width <= _MIN_SPLIT_BITS:
            break
        candidates = checkpoint(candidates)
        small_bucket_dfs.append(candidates.where(F.col("size") <= max_bucket_size))
        candidates = candidates.where(F.col("size") > max_bucket_size)
    bucket_members = (
        union_all([*small_bucket_dfs, candidates])
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    find_edges = per_row(partial(_find_spanning_edges, max_distance=max_distance))
    return flat_map(bucket_members, ["members"], find_edges, "a long, b long")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the lowest id in its group.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle forms a single
    shingle. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are grouped but never supply the ``component_id``, so it is null only if
    every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    compute_fingerprints = per_row(lambda text: [(fingerprint(text, shingle_words),)])
    fingerprinted = checkpoint(
        flat_map(
            documents,
            [F.col("text").cast("binary")],
            compute_fingerprints,
            "fingerprint long",
            ["doc_id"],
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = (
        distinct_fingerprints.join(
            broadcast_if_small(components), "fingerprint", "left"
        )
        .where("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(duplicates, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprinted, component_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest id in each ``group_near_duplicates`` group, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept if that
    id is the lowest in any group. Rows with a null id are always kept.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.expr("any(doc_id = component_id) AS leads")
    )
    duplicate_ids = checkpoint(id_stats.where("rows > 1 OR NOT leads").drop("rows"))
    unaffected_docs = join_with_bloom_filter(
        documents, F.col("doc_id"), duplicate_ids.select("doc_id"), "left_anti"
    )
    shared_id_docs = join_with_bloom_filter(
        documents,
        F.col("doc_id"),
        duplicate_ids.where("leads").select("doc_id"),
        "left_semi",
    )
    return unaffected_docs.union(shared_id_docs.dropDuplicates(["doc_id", "text"]))
