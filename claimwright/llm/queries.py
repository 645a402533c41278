"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.decontamination import find_contamination
from claimwright.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from claimwright.llm.licenses import scan_licenses
from claimwright.llm.line_dedup import remove_duplicate_lines
from claimwright.llm.neighbours import build_index, search
from claimwright.llm.packing import SequenceCapacity, pack_pieces
from claimwright.llm.quality import score_quality, train_quality_model
from claimwright.llm.simhash import group_near_duplicates
from claimwright.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from claimwright.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_host_keywords,
    train_url_classifier,
)

TOKENIZER_FILENAME = "word_bpe_49k.json"
# Only the token limit constrains packing, since the goal is to minimise the number of sequences.
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048, documents=2048)
QUERY_ID_MODULUS = 50
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each token piece's sequence and offset, with its token ids replaced by their checksum."""
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_CAPACITY.tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document passages that copy a benchmark item, verbatim or with edits."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each token piece."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line, exactly or within one word edit."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the unlabelled corpus and return each document's score and keep flag."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, train_quality_model(documents))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained on URLs from unwanted and other hosts.

    The rules are not used as training labels: they select domains and languages, and do not generalise to other sites.
    """
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, train_url_classifier(label_by_host_keywords(pages)), URL_RULES
    )
