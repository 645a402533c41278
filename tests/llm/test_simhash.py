"""Tests for SimHash near-duplicate grouping against a brute-force reference implementation."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from claimwright.llm.components import connected_components
from claimwright.llm.queries import read_table, simhash_groups
from claimwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
    group_near_duplicates,
)
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import documents, prose


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \t\x0b\n",
        "One",
        "one TWO",
        "a b c d",
        "ÄB\u00a0c \x1c d\x0ce",
        "x y z " * 40,
        prose(1, 3000),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text and text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 1024), (3, 1024), (3, 12), (6, 1024)]
)
def test_edges_yield_same_components_as_all_pairs_even_when_buckets_are_split(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(2), set()
    for centre in [0, *(rng.getrandbits(64) for _ in range(3))]:
        for _ in range(70):
            bits = range(rng.choice([12, 32, 64]))
            fingerprints.add(
                (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 7))))
                - 2**63
            )
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = find_fingerprint_edges(fingerprints_df, distance, bucket_limit).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_contracts_path_and_star_graphs_across_tasks(
    spark_with_hot_groups,
):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, 100 + n) for n in range(60)]
        + [(200, 201), (201, 200), (5, 5)]
    )
    labels = dict(
        connected_components(
            create_small_dataframe(spark_with_hot_groups, edges, "a long, b long")
        ).collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert labels.keys() == nodes and len(set(labels.values())) == 3
    assert find_connected_components(
        nodes, labels.items()
    ) == find_connected_components(nodes, edges)


def test_simhash_groups_query_matches_all_pairs_comparison(spark, small_data):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_table(spark, small_data, "documents").collect()
    }
    components = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(simhash_groups(spark, small_data).collect()) == sorted(expected)


DUPLICATE_TEXT = prose(1)
EDGE_CASE_ROWS = [
    (4, None),
    (3, ""),
    (7, DUPLICATE_TEXT),
    (7, DUPLICATE_TEXT),
    (8, DUPLICATE_TEXT.upper()),
    (None, DUPLICATE_TEXT),
    (9, prose(2, 50_000)),
]


def test_groups_edge_case_rows_with_broadcast_disabled(spark_at_scale):
    groups = (
        group_near_duplicates(documents(spark_at_scale, EDGE_CASE_ROWS))
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(groups) == Counter(
        [(4, 3), (3, 3), (7, 7), (7, 7), (8, 7), (None, 7), (9, 9)]
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 7, None, 9]
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
