"""Tests for the approximate nearest neighbour index, compared against exact search."""

import math

import numpy as np
import pytest

from claimwright.llm.centroids import (
    fit_balanced_centroids,
    build_centroid_graph,
    assign_posting_lists,
    select_probe_lists,
    l2_normalize,
)
from claimwright.llm.neighbours import (
    RecallTarget,
    build_index,
    limit_duplicate_embeddings,
    measure_recall,
    search,
)
from claimwright.llm.queries import nearest_neighbours, read_table
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def exact_neighbours(vectors, k=5):
    """Map each exact top-k (query, neighbour) pair to its cosine similarity. Every 50th vector is a query."""
    unit_vectors = l2_normalize(np.array(vectors, dtype=np.float32).astype(float))
    scores = {}
    for query_id in range(0, len(unit_vectors), 50):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        scores |= {(query_id, int(vec_id)): cosines[vec_id] for vec_id in nearest_ids}
    return scores


def assert_recall(rows, expected):
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert len(rows) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        math.isclose(row.score, expected[row.query_id, row.vec_id], abs_tol=1e-12)
        for row in hits
    )


def clustered(rng, count):
    return rng.normal(size=(30, 32))[rng.integers(30, size=count)] + 0.4 * rng.normal(
        size=(count, 32)
    )


@pytest.mark.parametrize(
    "shape", [clustered, lambda rng, count: rng.normal(size=(count, 64))]
)
def test_index_trained_on_sample_has_high_recall(spark, shape):
    vectors = shape(np.random.default_rng(5), 6000).tolist()
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, list_size=24, max_sample_rows=2000)
    assert index.postings.count() == len(vectors)
    assert_recall(
        search(index, df.where("vec_id % 50 = 0")).collect(), exact_neighbours(vectors)
    )


@pytest.mark.parametrize("recall", [0.85, 0.97])
def test_distance_ratio_is_tuned_to_recall_target(spark, recall):
    vectors = np.random.default_rng(9).normal(size=(8000, 96)).tolist()
    df = embeddings(spark, enumerate(vectors))
    expected = exact_neighbours(vectors)
    index = build_index(df, list_size=16, target=RecallTarget(recall))
    actual = set(
        search(index, df.where("vec_id % 50 = 0"))
        .select("query_id", "vec_id")
        .collect()
    )
    assert index.distance_ratio > 1
    assert len(actual & expected.keys()) / len(expected) == pytest.approx(
        recall, abs=0.05
    )


def test_measure_recall_uses_exact_search_as_ground_truth(spark):
    vectors = np.random.default_rng(8).normal(size=(1000, 16)).tolist()
    df = embeddings(spark, enumerate(vectors))
    search_options = {"distance_ratio": 1.0, "min_lists": 1}
    index = build_index(df, list_size=20)
    queries_df = df.where("vec_id % 50 = 0")
    expected = exact_neighbours(vectors)
    actual = set(
        search(index, queries_df, **search_options)
        .select("query_id", "vec_id")
        .collect()
    )
    assert (
        measure_recall(index, queries_df, **search_options)
        == len(actual & expected.keys()) / len(expected)
        < 0.9
    )


def test_nearest_neighbours_query_has_high_recall(spark, small_data):
    vectors = [
        row.embedding
        for row in read_table(spark, small_data, "embeddings")
        .orderBy("vec_id")
        .collect()
    ]
    assert_recall(
        nearest_neighbours(spark, small_data).collect(), exact_neighbours(vectors)
    )


def test_posting_lists_are_balanced_replicate_boundary_vectors_and_are_found_by_graph_search():
    unit_vectors = l2_normalize(clustered(np.random.default_rng(6), 8000))
    centroids = fit_balanced_centroids(unit_vectors, 400)
    assignments = assign_posting_lists(unit_vectors, centroids, 4, 1.15)
    graph = build_centroid_graph(centroids)
    assert np.bincount([list_ids[0] for list_ids in assignments]).max() <= 4 * 20
    assert 1 < np.mean(list(map(len, assignments))) <= 4
    for query in unit_vectors[:50]:
        probe_lists = select_probe_lists(query, centroids, graph, 16, 1.2)
        assert (
            set(np.argsort(-centroids @ query)[:4]) <= set(probe_lists)
            and len(probe_lists) < 60
        )


def test_duplicate_vectors_break_ties_by_lowest_id_across_blocks(spark):
    vectors = np.random.default_rng(7).normal(size=(600, 16))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours = (
        search(build_index(df), df.where("vec_id % 3 = 0"), block_rows=64)
        .where("query_id = 6")
        .collect()
    )
    assert [row.vec_id for row in sorted(neighbours)] == [0, 3, 9, 12, 15]


def test_duplicate_embeddings_are_limited_before_shuffle(spark):
    df = spark.range(300, numPartitions=4).selectExpr(
        "id AS vec_id", "array(float(least(id, 2))) AS embedding"
    )
    limited_df = limit_duplicate_embeddings(df, 3)
    assert "Partial" in limited_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.vec_id for row in limited_df.collect()) == [0, 1, 2, 3, 4]


def test_search_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3e38, 0.0]),
        (3, [0.0, 1e-40]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert sorted(search(build_index(df), df).collect()) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search(
            build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0])])
        ).collect()
        == []
    )
