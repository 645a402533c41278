"""Test contamination detection against brute-force alignment of every document with every benchmark item."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import documents, prose, with_conflicting_columns, words

sequences = st.lists(st.integers(0, 3), max_size=12)


def reference_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for a in item:
        prev_row, row = row, [0]
        for j, b in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if a == b else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


@settings(deadline=None, database=None)
@given(sequences, sequences)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_near_duplicate_detection_matches_brute_force_with_skewed_items(
    request, session
):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    items = [words(100 + i, 20 + 6 * i) for i in range(5)]

    def apply_random_edits(item, edit_rate):
        edits = [lambda word: [], lambda word: ["other"], lambda word: [word, "more"]]
        return [
            token
            for word in item
            for token in (
                rng.choice(edits)(word) if rng.random() < edit_rate else [word]
            )
        ]

    injected_passages = (
        [items[0]] * 20
        + [apply_random_edits(rng.choice(items), 0.25) for _ in range(20)]
        + [[]] * 15
        + [items[4][:8]] * 5
    )
    texts = [
        words(i, 30) + passage + words(-i - 500, 30)
        for i, passage in enumerate(injected_passages)
    ]
    expected = [
        (doc_id, item_id, score / (2 * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(item, text)) >= min(len(item), 40)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_contamination(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert sorted(matches_df.select("doc_id", "item_id", "score").collect()) == expected
    assert len(expected) >= 38 and max(doc_id for doc_id, _, _ in expected) < 40


def test_locates_match_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    filler = prose(1, 60_000)
    passage = "WHICH façade, of the three,\nfaces the river at dawn"
    item = "Which façade of the three faces the river at dawn?"
    benchmark_df = benchmark(
        spark, [(7, item), (7, item), (8, None), (9, "the"), (None, "")]
    )
    matches = find_contamination(
        documents(spark, [(1, f"{filler} {passage}!")]), benchmark_df
    ).collect()
    assert matches == [
        (1, 7, 1.0, len(filler) + 1, len(filler) + 1 + len(passage), passage)
    ]


def test_drops_only_contaminated_rows(spark):
    leaked_text = prose(2, 25)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, leaked_text),
            (3, leaked_text),
            (3, leaked_text),
            (3, prose(3)),
            (4, prose(4)),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(None, leaked_text)]))
    assert clean_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter([1, 2, 3, 4])


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, prose(1))])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [(1, prose(1))]), benchmark(spark, [])
        ).collect()
        == []
    )
