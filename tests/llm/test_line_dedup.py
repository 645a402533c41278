"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm.line_dedup import (
    EditThreshold,
    hash_deletion_variants,
    edit_distance,
    remove_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm.corpus import documents, prose, words

short_lines = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=6)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, max_examples=400, database=None)
@given(short_lines, short_lines, st.integers(1, 3))
def test_lines_share_deletion_variant_iff_within_max_edits(left, right, max_edits):
    variants = [
        set(np.concatenate(list(hash_deletion_variants(line, max_edits))).tolist())
        for line in (left, right)
    ]
    assert bool(variants[0] & variants[1]) == (levenshtein(left, right) <= max_edits)
    assert edit_distance(left, right, max_edits) == min(
        levenshtein(left, right), max_edits + 1
    )


def generate_edited_corpus(unit):
    rng = random.Random(3)
    originals = [rng.choices("abcd", k=rng.randint(3, 11)) for _ in range(12)]

    def generate_line():
        tokens = list(rng.choice(originals))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcd", k=rng.randint(0, 1)
            )
        return (" " if unit == "word" else "").join(tokens)

    return [
        (doc_id, "\n".join(generate_line() for _ in range(5))) for doc_id in range(40)
    ]


@pytest.mark.parametrize(
    ("session", "bound"),
    [
        ("spark", EditThreshold(0)),
        ("spark_at_scale", EditThreshold(1, "word", 5)),
        ("spark", EditThreshold(2, "word", 4)),
        ("spark", EditThreshold(1, "character", 1)),
    ],
)
def test_removes_line_iff_earlier_line_is_within_edit_threshold(
    request, session, bound
):
    def is_duplicate(line, earlier):
        meets_min_length = min(len(line), len(earlier)) >= bound.min_length
        return (
            line == earlier
            or meets_min_length
            and levenshtein(line, earlier) <= bound.max_edits
        )

    rows = generate_edited_corpus(bound.unit)
    seen = []
    expected = {}
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            tokens = line.split() if bound.unit == "word" else list(line)
            if not tokens or not any(is_duplicate(tokens, earlier) for earlier in seen):
                retained_lines.append(line)
            seen.append(tokens)
        expected[doc_id] = "\n".join(retained_lines)
    deduped_df = remove_duplicate_lines(
        documents(request.getfixturevalue(session), rows), bound
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_duplicates_reference_original_line_regardless_of_length(spark):
    long_line = words(1, 40_000)
    edited_line = [*long_line[:39_000], "changed", *long_line[39_001:]]
    rows = [
        (2, "Menu\n" + " ".join(edited_line)),
        (1, " ".join(long_line) + "\nMenu"),
        (3, "  Menu \r\nMenus"),
    ]
    duplicates = find_duplicate_lines(documents(spark, rows)).collect()
    assert sorted(duplicates) == [(2, 0, 1, 1, 0), (2, 1, 1, 0, 1), (3, 0, 1, 1, 0)]


def test_preserves_edge_case_rows_and_passthrough_columns(spark):
    line = prose(1, 12)
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (3, f"x\n\n{line}\n\nx"),
        (3, f"x\n\n{line}\n\nx"),
        (4, line),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_duplicate_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    assert Counter(
        (row.doc_id, row.text, row.removed_lines, row["_gone"])
        for row in deduped_df.collect()
    ) == Counter(
        (*row, "theirs")
        for row in [
            (1, None, 0),
            (2, "", 0),
            (None, line, 0),
            *[(3, "x\n\n", 2)] * 2,
            (4, "", 1),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
