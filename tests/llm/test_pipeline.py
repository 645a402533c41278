"""Tests that each corpus pipeline stage removes only the bad data seeded for it."""

from collections import Counter

import corpus_pipeline
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns, words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = prose(500, 30)


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_rows_from_previous_output(spark, tmp_path):
    footer = prose(600, 12)
    long_doc_words = words(700, 4000)
    rewrapped = "\n".join(
        " ".join(long_doc_words[start : start + 100]) for start in range(1, 4000, 100)
    )
    clean_rows = [(i, f"{prose(i)}\n{footer}") for i in range(30)] + [
        (30, " ".join(long_doc_words)),
        (None, prose(31)),
    ]
    low_quality_rows = [(100 + i, "### ".join(words(i, 40))) for i in range(5)] + [
        (105, None),
        (106, ""),
    ]
    seeded_rows = [
        (200, clean_rows[3][1]),
        (300, rewrapped),
        clean_rows[5],
        (400, f"{prose(32)} {BENCHMARK_TEXT} {prose(33)}"),
    ]
    write_tables(spark, tmp_path, clean_rows + low_quality_rows + seeded_rows)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = Counter(
        doc_id for doc_id, _ in clean_rows + low_quality_rows + seeded_rows
    )
    removed_ids_by_stage = [range(100, 107), [200], [300, 5], [400], []]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        input_df = docs_df
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df, expected_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), expected_ids - Counter(removed_ids)
        assert (
            Counter(
                row.doc_id
                for row in docs_df.collect()
                if "piece" not in row or row.piece == 0
            )
            == expected_ids
        ), name
        assert input_df.dtypes == expected_dtypes
    retained_rows = input_df.collect()
    assert [row.doc_id for row in retained_rows if footer in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row["_removed"] == "theirs"
        for row in retained_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_preserves_invalid_utf8_and_nested_columns(spark, tmp_path):
    # An invalid UTF-8 byte is deliberately appended to each text.
    write_tables(spark, tmp_path, [(i, prose(i)) for i in range(5)])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr(
        "doc_id",
        "concat(text, string(X'C3')) AS text",
        "n_chars",
        "map('seen', array(timestamp'2024-03-01 06:00:00')) AS visits",
        "named_struct('price', 1.5, 'raw', X'00') AS details",
    )
    expected = sorted(
        docs_df.selectExpr("doc_id", "hex(text)", "visits", "details").collect()
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    assert (
        sorted(docs_df.selectExpr("doc_id", "hex(text)", "visits", "details").collect())
        == expected
    )
    assert corpus_pipeline.pack(spark, docs_df, str(tmp_path)).count() == 5
