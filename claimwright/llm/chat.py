"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

A hidden Markov model has two states per role: a line opens a turn or continues one. It emits the line's
speaker marker, spacing, ending and length. Baum-Welch fits it to an unlabelled corpus, and Viterbi
then decodes the roles, even when speakers have custom names or a marker is missing or only quoted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwright.llm import transcript_lines as seen
from claimwright.llm.batches import flat_map, map_slices, per_row, python_values
from claimwright.llm.chains import ChainBatch
from claimwright.llm.transcript_lines import (
    FEATURE_CARDINALITIES,
    ROLES,
    TranscriptLine,
    extract_line_features,
    split_lines,
)
from claimwright.storage.scratch import checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# The state index is the role index if the line opens a turn, offset by the number of roles if it continues one.
_NUM_STATES = 2 * len(ROLES)
_OPENING = slice(0, len(ROLES))
_CONTINUING = slice(len(ROLES), _NUM_STATES)
_MIN_PROBABILITY = 1e-100
# The prior has the same weight as this many observed lines per state.
_PRIOR_PSEUDOCOUNT = 50

_RESULT_SCHEMA = (
    "turns array<struct<role string, text string>>, rendered string, "
    "assistant_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters. ``tables`` holds the initial, transition and per-feature emission probabilities."""

    tables: tuple[np.ndarray, ...]

    @classmethod
    def from_counts(cls, counts: Sequence[np.ndarray]) -> "TranscriptModel":
        return cls(tuple(table / table.sum(axis=-1, keepdims=True) for table in counts))

    def log_scores(
        self, features: np.ndarray, chains: ChainBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission and transition log scores for the concatenated lines of a batch."""
        log_initial, log_transitions, *log_emissions = (
            np.log(table + _MIN_PROBABILITY) for table in self.tables
        )
        emissions = sum(
            table.T[values] for table, values in zip(log_emissions, features.T)
        )
        emissions[chains.firsts] += log_initial
        return emissions, np.broadcast_to(
            log_transitions, (len(features), _NUM_STATES, _NUM_STATES)
        )


def build_initial_model() -> TranscriptModel:
    """Build the prior model for a typical chat: user and assistant alternate, and a marker usually opens a turn."""
    initial_probs = np.array([0.2, 0.75, 0.05, 0, 0, 0])
    role_transitions = np.array(
        [[0.01, 0.97, 0.02], [0.005, 0.02, 0.975], [0.005, 0.975, 0.02]]
    )
    transitions = np.tile(
        np.hstack([0.4 * role_transitions, 0.6 * np.eye(len(ROLES))]), (2, 1)
    )
    marker, spacing, ending, length = (
        np.ones((_NUM_STATES, size)) for size in FEATURE_CARDINALITIES
    )
    marker[_OPENING, : len(ROLES)] = 70 * np.eye(len(ROLES))
    marker[_OPENING, [seen.FIRST_SPEAKER, seen.SECOND_SPEAKER]] = [
        [0.5, 0.1],
        [20, 0.5],
        [0.5, 20],
    ]
    marker[_OPENING, [seen.STRAY, seen.UNMARKED]] = [0.2, 5]
    marker[_CONTINUING] = 0.001
    marker[_CONTINUING, [seen.STRAY, seen.UNMARKED]] = [3, 97]
    spacing[_OPENING, seen.AFTER_TEXT] = 0.02
    spacing[_CONTINUING, [seen.AFTER_BLANK, seen.AFTER_TEXT]] = [0.15, 0.85]
    ending[ROLES.index("user") :: len(ROLES), seen.QUESTION] = 3
    return TranscriptModel.from_counts(
        [initial_probs, transitions, marker, spacing, ending, length]
    )


def _compute_expected_counts(df: DataFrame, model: TranscriptModel) -> list[np.ndarray]:
    """Run the E-step: compute the expected count of each probability table entry, summed over all transcripts."""

    def count_slice(transcripts: pa.Array) -> Iterator[list]:
        encoded = transcripts.to_pylist()
        features = np.frombuffer(b"".join(encoded), dtype=np.uint8).reshape(
            -1, len(FEATURE_CARDINALITIES)
        )
        chains = ChainBatch(
            [len(lines) // len(FEATURE_CARDINALITIES) for lines in encoded]
        )
        _, states, transitions = chains.marginals(*model.log_scores(features, chains))
        emissions = [
            states.T @ np.eye(size)[values]
            for size, values in zip(FEATURE_CARDINALITIES, features.T)
        ]
        counts = np.concatenate(
            [states[chains.firsts].sum(axis=0), transitions.sum(axis=0), *emissions],
            axis=None,
        )
        yield [np.arange(len(counts)), counts]

    end_offsets = np.cumsum([table.size for table in model.tables])
    totals = np.zeros(end_offsets[-1])
    for entry, total in (
        map_slices(df, count_slice, "entry long, uses double")
        .groupBy("entry")
        .sum("uses")
        .collect()
    ):
        totals[entry] = round(total, 6)
    return [
        part.reshape(table.shape)
        for part, table in zip(np.split(totals, end_offsets), model.tables)
    ]


def train_transcript_model(df: DataFrame, iterations: int = 4) -> TranscriptModel:
    """Fit the model to the ``transcript`` column with Baum-Welch. If there are no lines, it equals the prior."""
    encode_features = per_row(
        lambda transcript: [(extract_line_features(split_lines(transcript)).tobytes(),)]
    )
    features_df = checkpoint(
        flat_map(df, ["transcript"], encode_features, "features binary")
    )
    model = prior = build_initial_model()
    for _ in range(iterations):
        table_pairs = zip(_compute_expected_counts(features_df, model), prior.tables)
        model = TranscriptModel.from_counts(
            [counts + _PRIOR_PSEUDOCOUNT * probs for counts, probs in table_pairs]
        )
    return model


def _group_into_turns(
    lines: Sequence[TranscriptLine], markers: np.ndarray, states: Iterator[int]
) -> list[tuple[str, str]]:
    turns: list[tuple[str, list[str]]] = []
    for line, marker, state in zip(lines, markers, states):
        if state < len(ROLES):
            text = line.text if marker == seen.STRAY else line.text[line.marker_end :]
            turns.append((ROLES[state], [text] if text.strip() else []))
        else:
            parts = turns[-1][1]
            parts.append(line.gap + line.text if parts else line.text)
    return [(role, "\n".join(parts)) for role, parts in turns]


def parse_turns(
    transcripts: Sequence[str | None], model: TranscriptModel
) -> list[list[tuple[str, str]]]:
    """Parse each transcript into (role, text) turns using Viterbi decoding."""
    line_lists = [split_lines(transcript) for transcript in transcripts]
    features = [extract_line_features(lines) for lines in line_lists]
    chains = ChainBatch(list(map(len, line_lists)))
    states = iter(
        chains.viterbi(*model.log_scores(np.concatenate(features), chains)).tolist()
    )
    return [
        _group_into_turns(lines, line_features[:, 0], states)
        for lines, line_features in zip(line_lists, features)
    ]


def render_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the ChatML text and the code point spans to train on: each assistant message with its end token.

    Control tokens inside a message are escaped with a space so that message text cannot open or end a turn.
    """
    parts, spans, position = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{role}\n"
        body = text.replace("<|im_", "< |im_") + TURN_END
        start = position + len(header)
        if role == "assistant":
            spans.append((start, start + len(body)))
        parts.append(f"{header}{body}\n")
        position += len(parts[-1])
    return "".join(parts), spans


def format_transcripts(
    df: DataFrame, model: TranscriptModel, keep: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Convert each ``transcript`` to ``turns``, ``rendered`` and ``assistant_spans``, preceded by the ``keep`` columns.

    Markers and the blank lines between turns are dropped; all other lines are kept. A null or blank transcript
    has no turns and renders as an empty string. Null ids and duplicate rows pass through, an output column
    replaces a passthrough column of the same name, and empty input produces no rows.
    """

    def format_slice(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(turns, *render_turns(turns))]
            for turns in parse_turns(python_values(texts), model)
        ]

    return flat_map(df, ["transcript"], format_slice, _RESULT_SCHEMA, keep)
