"""Tests for tokenization against the reference tokenizer, and for packing constraints and lossless round trips."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimwright.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from claimwright.llm.queries import TOKENIZER_FILENAME, packed_sequences, read_table
from claimwright.llm.tokens import (
    make_text_encoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import documents, prose, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"aAßÉµªÿİΣ1.,!#*'-_ \t\n\x0b\x1c\x85\u00a0\u0301",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "</w>",
]


def pack_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encode = make_text_encoder(Tokenizer.from_file(get_tokenizer_path(name)))

    @settings(deadline=None, max_examples=600, database=None)
    @given(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    )
    def assert_same_token_ids(text):
        assert encode(text) == pack_ids(
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_token_ids()


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(64), SequenceCapacity(64, 3, 1500, (1.0, 0.5, 2.0))]
)
def test_best_fit_packing_matches_brute_force(capacity):
    lengths = (
        np.random.default_rng(9).integers(0, 64, 300) // np.tile([1, 2, 5], 100) + 1
    )
    residuals, expected = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = np.minimum([lengths[piece], 1, lengths[piece] ** 2], capacity.limits)
        norms = {
            sequence_id: (
                np.square((residual - demand) / capacity.limits) * capacity.weights
            ).sum()
            for sequence_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        expected[piece] = min(norms, key=norms.get, default=len(residuals))
        residuals += [np.array(capacity.limits)] * (not norms)
        residuals[expected[piece]] -= demand
    sequence_ids, _ = pack_best_fit(lengths, capacity)
    assert dict(enumerate(sequence_ids)) == expected
    has_multiple_pieces = np.bincount(sequence_ids) > 1
    assert (
        np.bincount(sequence_ids, lengths).max() <= 64
        and np.bincount(sequence_ids).max() <= capacity.documents
    )
    assert (
        np.bincount(sequence_ids, lengths**2)[has_multiple_pieces].max()
        <= capacity.limits[2]
    )


def test_query_packs_every_token_once_with_near_optimal_sequence_count(
    spark, small_data, tokenizer
):
    expected = []
    for row in read_table(spark, small_data, "documents").collect():
        token_ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_ids(piece_tokens)),
                )
            )
    rows = packed_sequences(spark, small_data).orderBy("offset").collect()
    token_counts = defaultdict(int)
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in rows:
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= 2048 and len(token_counts) <= math.ceil(
        1.02 * sum(token_counts.values()) / 2048
    )


def test_edge_case_rows_round_trip_across_packing_groups(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 31),
        (5, prose(1, 20_000)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(TOKENIZER_FILENAME), max_tokens=32
    )
    unpacked, expected = Counter(), Counter()
    for row in assemble_sequences(
        pack_pieces(pieces_df, SequenceCapacity(32), group_pieces=200)
    ).collect():
        ends = [4 * offset for offset in row.offsets[1:]] + [len(row.ids)]
        assert len(row.ids) <= 4 * 32
        unpacked.update(
            zip(
                row.doc_ids,
                (
                    bytes(row.ids[4 * start : end])
                    for start, end in zip(row.offsets, ends)
                ),
            )
        )
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, pack_ids(token_ids[start : start + 32]))
            for start in range(0, len(token_ids), 32)
        )
    assert unpacked == expected


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [(5, "old"), (None, "old")], "length long, offset string"
        )
    )
    packed_df = pack_pieces(pieces_df, SequenceCapacity(8))
    assert Counter(
        (row.length, row.offset, row["odd.name"], row.row)
        for row in packed_df.collect()
    ) == Counter([(5, 0, "theirs", "theirs"), (None, 5, "theirs", "theirs")])
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, SequenceCapacity(4))


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), get_tokenizer_path(TOKENIZER_FILENAME)
            )
        ).collect()
        == []
    )
