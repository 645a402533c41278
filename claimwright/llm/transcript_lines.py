"""Parse chat transcripts into lines and extract features for speaker role labelling."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")

# The marker feature is either an index into ROLES or one of these values.
FIRST_SPEAKER, SECOND_SPEAKER, STRAY, UNMARKED = range(len(ROLES), len(ROLES) + 4)
# The spacing before a line. Blank lines are uninformative unless the transcript uses them to separate turns.
AFTER_BLANK, AFTER_TEXT, ANY_SPACING = range(3)
QUESTION, SENTENCE, OPEN_END = range(3)
NUM_LENGTH_BINS = 6

# The number of values of each feature: marker, spacing, ending and length.
FEATURE_CARDINALITIES = (UNMARKED + 1, ANY_SPACING + 1, OPEN_END + 1, NUM_LENGTH_BINS)

# Common speaker names for each role, in the order of ROLES.
_ROLE_ALIASES = (
    "system sys instructions developer context",
    "user human customer client prompter question q me",
    "assistant ai bot chatbot agent model answer response a",
)
_ROLE_BY_ALIAS = {
    alias: role
    for role, aliases in enumerate(_ROLE_ALIASES)
    for alias in aliases.split()
}

_SPEAKER_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23})?"
_MARKER_STYLES = (
    rf"<\|im_start\|>({_SPEAKER_PATTERN})$",
    rf"<\|?({_SPEAKER_PATTERN})\|?>",
    rf"\[({_SPEAKER_PATTERN})\](?!\():?",
    rf"#{{1,4}} ({_SPEAKER_PATTERN})(?::|$)",
    rf"\*\*({_SPEAKER_PATTERN})(?::\*\*|\*\*:)",
    rf"({_SPEAKER_PATTERN}):(?!\S)",
)
_MARKER_PATTERN = re.compile(
    rf"(?:\[[\d:. -]{{4,24}}\] )?(?:{'|'.join(_MARKER_STYLES)}) ?"
)
_LINE_END_PATTERN = re.compile(r"(?:<\|im_end\|>)?(?:\r?\n|\Z)")


class TranscriptLine(NamedTuple):
    """A non-blank line, its preceding blank lines (``gap``), and any marker's style, speaker and end offset."""

    gap: str
    text: str
    style: int | None
    speaker: str | None
    marker_end: int


def split_lines(transcript: str | None) -> list[TranscriptLine]:
    """Parse a transcript into non-blank lines, ignoring speaker markers inside fenced code blocks."""
    raw_lines = _LINE_END_PATTERN.split(transcript or "")
    fence_indices = [
        index for index, text in enumerate(raw_lines) if text.count("```") % 2
    ]
    code_line_indices = {
        index
        for start, end in zip(fence_indices[::2], fence_indices[1::2])
        for index in range(start + 1, end + 1)
    }
    lines, blank_lines = [], []
    for index, text in enumerate(raw_lines):
        if not text.strip():
            blank_lines.append(f"{text}\n")
            continue
        match = None if index in code_line_indices else _MARKER_PATTERN.match(text)
        marker = (
            (match.lastindex, match[match.lastindex].lower(), match.end())
            if match
            else (None, None, 0)
        )
        lines.append(TranscriptLine("".join(blank_lines), text, *marker))
        blank_lines = []
    return lines


def _classify_markers(lines: Sequence[TranscriptLine]) -> list[int]:
    """Return the marker feature for each line.

    Only markers in the transcript's primary style are recognized. Unknown speaker names are only assigned
    to roles that no known alias has matched.
    """
    style_counts = Counter(line.style for line in lines if line.style)
    primary_style = lines[0].style or max(
        style_counts, key=style_counts.get, default=None
    )
    speaker_counts = Counter(
        line.speaker for line in lines if line.speaker and line.style == primary_style
    )
    marker_by_speaker = {
        name: _ROLE_BY_ALIAS[name] for name in speaker_counts if name in _ROLE_BY_ALIAS
    }
    matched_roles = {ROLES[role] for role in marker_by_speaker.values()}
    unassigned_markers = [
        marker
        for role, marker in (("user", FIRST_SPEAKER), ("assistant", SECOND_SPEAKER))
        if role not in matched_roles
    ]
    top_unknown_speakers = [
        name
        for name, _ in speaker_counts.most_common()
        if name not in marker_by_speaker
    ][: len(unassigned_markers)]
    marker_by_speaker |= zip(
        (name for name in speaker_counts if name in top_unknown_speakers),
        unassigned_markers,
    )
    return [
        (
            UNMARKED
            if not line.style
            else (
                marker_by_speaker.get(line.speaker, STRAY)
                if line.style == primary_style
                else STRAY
            )
        )
        for line in lines
    ]


def extract_line_features(lines: Sequence[TranscriptLine]) -> np.ndarray:
    """Return a feature matrix with one row per line and one column per entry in ``FEATURE_CARDINALITIES``."""
    if not lines:
        return np.empty((0, len(FEATURE_CARDINALITIES)), dtype=np.uint8)
    markers = _classify_markers(lines)
    turn_has_gap = [
        bool(line.gap) for line, marker in zip(lines[1:], markers[1:]) if marker < STRAY
    ]
    uses_blank_separators = 2 * sum(turn_has_gap) >= len(turn_has_gap)
    rows = []
    for line, marker in zip(lines, markers):
        spacing = (
            ANY_SPACING
            if not uses_blank_separators
            else AFTER_BLANK if line.gap or not rows else AFTER_TEXT
        )
        last_char = line.text.rstrip()[-1]
        ending = (
            QUESTION
            if last_char == "?"
            else SENTENCE if last_char in ".!" else OPEN_END
        )
        length_bin = min(
            (len(line.text) - line.marker_end).bit_length() // 2, NUM_LENGTH_BINS - 1
        )
        rows.append((marker, spacing, ending, length_bin))
    return np.array(rows, dtype=np.uint8)
