"""Build a shuffled training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory that contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.llm.decontamination import remove_benchmark_passages
from hopledger.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from hopledger.llm.line_dedup import remove_repeated_lines
from hopledger.llm.mixing import mix_sources
from hopledger.llm.quality import CoTrainingConfig, train_quality_model
from hopledger.llm.rows import read_table, text_length, unwrap_row
from hopledger.session import written_out


def _select_with_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, plus a ``row`` struct that protects the original columns from being overwritten."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", *extra_columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those that the co-trained classifiers flag as low quality or toxic."""
    config = CoTrainingConfig()
    input_df = _select_with_row(docs, *config.metadata)
    model = train_quality_model(
        input_df.drop("row"), read_table(spark, sf_dir, "labels"), config
    )
    return unwrap_row(model.score(input_df).where("kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line sequences that appear in an earlier document, and drop documents that become blank as a result."""
    deduplicated_df = remove_repeated_lines(
        _select_with_row(docs).withColumn(
            "row", F.col("row").withField("text", F.lit(""))
        )
    )
    filtered_df = deduplicated_df.where(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return unwrap_row(filtered_df, text="text", n_chars=text_length())


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that share a word 10-gram with a benchmark item, since nearby text may leak the answer."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return unwrap_row(
        remove_benchmark_passages(
            _select_with_row(docs), benchmark_df, match_words=10, max_hit_share=0
        )
    )


def mix_to_equal_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one shuffled epoch with all sources weighted equally by character count."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix_to_equal_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    The final stage's files are written in training order, which is also recorded in ``shuffle_key``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written_out(stage(spark, docs, sf_dir))
    return docs
