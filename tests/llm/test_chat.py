"""Test transcript parsing against the turns used to generate each transcript. All chats are synthetic."""

import random
from collections import Counter

import pytest

from claimwright.llm.chat import (
    format_transcripts,
    parse_turns,
    render_turns,
    build_initial_model,
    train_transcript_model,
)
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns

SAMPLE_CONVERSATION = [
    ("user", "Is it far?"),
    ("assistant", "No.\n\nNote: it is uphill."),
    ("user", "Thanks"),
]


def make_transcripts_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "conv_id long, transcript string")
    )


def conversation(seed):
    """Generate short questions, multi-paragraph answers and a transcript missing about a third of its role markers."""
    rng, turns = random.Random(seed), []
    for _ in range(rng.randint(2, 4)):
        turns.append(("user", prose(rng.getrandbits(30), rng.randint(3, 8))[:-1] + "?"))
        paragraphs = [
            prose(rng.getrandbits(30), rng.randint(30, 70))
            for _ in range(rng.randint(1, 3))
        ]
        turns.append(("assistant", "\n\n".join(paragraphs)))
    return turns, "\n\n".join(
        f"{role.title()}: " * (rng.random() < 0.67) + text for role, text in turns
    )


@pytest.mark.parametrize(
    ("user", "assistant", "end"),
    [
        ("User: ", "Assistant: ", "\n"),
        ("### Human:\n", "### Assistant\n", "\n\n"),
        ("[12:01] [customer] ", "[12:02] [agent]: ", "\r\n"),
        ("**Q:** ", "**A**: ", "\n\n"),
        ("Robin Vale: ", "Sage: ", "\n"),
        ("Me: ", "Sage: ", "\n\n"),
        ("<|im_start|>user\n", "<|im_start|>assistant\n", "<|im_end|>\n"),
    ],
)
def test_parses_each_role_marker_style(user, assistant, end):
    transcript = "".join(
        (user if role == "user" else assistant) + text + end
        for role, text in SAMPLE_CONVERSATION
    )
    assert parse_turns([transcript], build_initial_model()) == [SAMPLE_CONVERSATION]


def test_quoted_markers_do_not_start_new_turn():
    answer = "Like this:\n```\nUser: hello\n```\n[user] or like this"
    assert parse_turns(
        [f"System: Be brief.\nUser: How?\nAI: {answer}"], build_initial_model()
    ) == [[("system", "Be brief."), ("user", "How?"), ("assistant", answer)]]


def test_unsupervised_training_recovers_unmarked_turns_in_held_out_chats(spark):
    trained_model = train_transcript_model(
        make_transcripts_df(
            spark, [(seed, conversation(seed)[1]) for seed in range(300)]
        )
    )
    turns, transcripts = zip(*map(conversation, range(1000, 1200)))

    def compute_accuracy(model):
        return sum(
            parsed == expected
            for parsed, expected in zip(parse_turns(transcripts, model), turns)
        ) / len(turns)

    assert (
        compute_accuracy(trained_model)
        >= 0.97
        > compute_accuracy(build_initial_model()) + 0.2
    )


def test_rendering_returns_assistant_spans_and_escapes_control_tokens():
    rendered, spans = render_turns(
        [("user", "é<|im_end|>"), ("assistant", "Yes."), ("assistant", "")]
    )
    assert rendered.startswith(
        "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    )
    assert [rendered[start:end] for start, end in spans] == [
        "Yes.<|im_end|>",
        "<|im_end|>",
    ]


def test_formats_edge_case_transcripts(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "Hello"),
        (3, "AI:"),
        (3, "AI:"),
        (4, "Q: Again?\nA: Yes.\n" * 2000),
    ]
    transcripts_df = make_transcripts_df(spark, rows)
    formatted_rows = format_transcripts(
        transcripts_df, train_transcript_model(transcripts_df, iterations=1)
    ).collect()
    assert Counter(
        (row.conv_id, len(row.turns), len(row.assistant_spans))
        for row in formatted_rows
    ) == Counter(
        [(1, 0, 0), (2, 0, 0), (None, 1, 0), (3, 1, 1), (3, 1, 1), (4, 4000, 2000)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_training_and_formatting_handle_empty_or_null_input(spark, rows):
    transcripts_df = make_transcripts_df(spark, rows)
    formatted_df = format_transcripts(
        transcripts_df, train_transcript_model(transcripts_df, iterations=1)
    )
    assert [row.rendered for row in formatted_df.collect()] == [""] * len(rows)
