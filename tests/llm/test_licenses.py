"""Test the license scan against brute-force containment of every template at every offset."""

import random
from collections import Counter

import pytest

from claimwright.llm.license_templates import LICENSE_TEMPLATES
from claimwright.llm.licenses import ScanSettings, scan_licenses
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import assert_native_plan, documents, prose, words


def containment(template, text):
    template_shingles, text_shingles = (
        list(zip(tokens, tokens[1:], tokens[2:])) for tokens in (template, text)
    )
    return max(
        len(
            set(template_shingles)
            & set(text_shingles[i : i + 2 * len(template_shingles)])
        )
        for i in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_each_builtin_template_matches_only_its_own_license(spark):
    rows = [
        (i, f"{prose(i, i)}\n{text}.\n{prose(-1)}")
        for i, (_, text) in enumerate(LICENSE_TEMPLATES)
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert_native_plan(matches_df)
    assert sorted(
        matches_df.select("doc_id", "license", "containment", "start_word").collect()
    ) == [(i, name, 1.0, i) for i, (name, _) in enumerate(LICENSE_TEMPLATES)]


@pytest.mark.parametrize(
    ("session", "hashes_per_band"), [("spark_at_scale", 1), ("spark", 2)]
)
def test_edited_notice_detection_matches_brute_force(request, session, hashes_per_band):
    spark = request.getfixturevalue(session)
    rng = random.Random(8)
    templates = {f"license {size}": words(200 + size, size) for size in (4, 9, 25, 60)}
    texts = []
    for i in range(60):
        notice = list(rng.choice(list(templates.values())))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(notice))
            notice[pos : pos + rng.randint(0, 1)] = ["acme", "2024"][
                : rng.randint(0, 2)
            ]
        texts.append(words(i, i % 20) + notice + words(-i - 500, i % 7))
    expected = [
        (doc_id, name, score)
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
        if len(text) >= 3 and (score := containment(template, text)) >= 0.8
    ]
    templates_df = create_small_dataframe(
        spark,
        zip(templates, map(" ".join, templates.values())),
        "license string, text string",
    )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = scan_licenses(
        docs_df, templates_df, ScanSettings(hashes_per_band=hashes_per_band)
    )
    assert (
        sorted(matches_df.select("doc_id", "license", "containment").collect())
        == expected
    )
    assert any(score < 1 for _, _, score in expected) and len(expected) < len(texts)


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    notice = "ALL rights\nreserved!"
    fragmented_notice = f"Released under the {prose(1, 20)} under the MIT {prose(2, 20)} the MIT License"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, fragmented_notice),
        (None, notice),
        (5, notice),
        (5, notice),
    ]
    matches_df = scan_licenses(
        documents(spark, [*rows, (6, f"{prose(3, 50_000)} {notice}")])
    )
    assert Counter(
        matches_df.select("doc_id", "start_word", "end_word", "notice").collect()
    ) == Counter(
        (doc_id, start, start + 3, "all rights reserved")
        for doc_id, start in [(None, 0), (5, 0), (5, 0), (6, 50_000)]
    )


def test_empty_input_and_invalid_templates_return_no_matches(spark):
    invalid_templates_df = create_small_dataframe(
        spark, [("none", None), ("short", "all rights")], "license string, text string"
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(
            documents(spark, [(1, "All rights reserved")]), invalid_templates_df
        ).collect()
        == []
    )
