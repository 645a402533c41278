"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
and every stage handles empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.columns import unique_column_name
from claimwright.llm.decontamination import drop_contaminated
from claimwright.llm.line_dedup import remove_duplicate_lines
from claimwright.llm.quality import drop_low_quality, train_quality_model
from claimwright.llm.queries import build_packing_manifest, read_table
from claimwright.llm.simhash import drop_near_duplicates
from claimwright.storage.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return drop_low_quality(docs, train_quality_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` for modified documents, and drop those that become blank."""
    removed_count_column = unique_column_name(docs, "_removed")
    is_unchanged = F.col(removed_count_column) == 0
    cleaned = remove_duplicate_lines(docs, count_column=removed_count_column).where(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    return cleaned.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    ).drop(removed_count_column)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash near-duplicate group and drop duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's token chunks to training sequences. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage and reading it back."""
    folder = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = read_table(spark, folder, name)
    return docs
