"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.llm.chat import format_conversations
from hopledger.llm.decontamination import remove_benchmark_passages
from hopledger.llm.exact_dedup import find_exact_duplicates
from hopledger.llm.jaccard_join import SimilarityConfig, link_similar_documents
from hopledger.llm.licenses import scan_licenses
from hopledger.llm.line_dedup import remove_repeated_lines
from hopledger.llm.mixing import mix_sources
from hopledger.llm.quality import train_quality_model
from hopledger.llm.rows import read_table, text_length
from hopledger.llm.substring_dedup import remove_repeated_substrings
from hopledger.llm.warc import read_archive, write_archive
from hopledger.session import new_scratch_path


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.9 on 3-word shingles and count each document's links."""
    documents = read_table(spark, data_dir, "documents")
    return link_similar_documents(
        documents, SimilarityConfig(shingle_words=3, threshold=0.9)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 20-word spans and compute a digest of the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting sources equally so that none dominates."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document to help decide what can be used for training."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus, such as menus and footers."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).withColumn(
        "n_chars", text_length()
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items and hash the matching item IDs."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return remove_benchmark_passages(documents, benchmark, match_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to a WARC archive with deduplicated payloads, then read the records back."""
    path = output_dir or new_scratch_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path, with_payloads=False).drop("url")


def exact_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each document, count the documents with identical text and identify the one to keep (largest ID)."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"), output_dir)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from the labelled documents and predict quality and toxicity probabilities for all documents."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = train_quality_model(documents, labels).score(documents)
    return scored.select("doc_id", "quality_score", "toxic_score", "kept")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as message lists and training text, in reply order and with quoted text removed."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
