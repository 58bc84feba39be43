"""Shared helpers for reading tables, building document keys and passing input columns through operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.columns import ColumnOrName, as_column
from hopledger.network.iteration import broadcast_if_small
from hopledger.session import checkpoint_and_count


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_length() -> Column:
    """Return the length of ``text``, for recomputing ``n_chars`` after the text changes."""
    return F.length("text").cast("long")


def null_to_max_long(column: ColumnOrName) -> Column:
    """Cast to long and replace null with the maximum long value, for use as a sort or join key."""
    return F.coalesce(as_column(column).cast("long"), F.lit(2**63 - 1))


def document_key(
    doc_id: ColumnOrName = "doc_id", text: ColumnOrName = "text"
) -> Column:
    """Build an (ID, text hash) key that identifies and orders documents even when IDs are null or duplicated."""
    return F.struct(
        null_to_max_long(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")
    )


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def wrap_row(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def unwrap_row(df: DataFrame, **output_columns: ColumnOrName) -> DataFrame:
    """Unpack the ``row`` struct and add ``output_columns``, overwriting any columns of the same name."""
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, as_column(value))
    return df.select(row.alias("row")).select("row.*")


def prepare_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint and count one side of a join, and broadcast it only if it is small enough."""
    return broadcast_if_small(*checkpoint_and_count(lookup_df))
