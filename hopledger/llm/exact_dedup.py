"""Find exact duplicate texts using an extendible hash index on shared storage (Fagin et al., 1979).

A text's key is a short hash. The directory maps the leading bits of a key to a bucket, and is doubled until no
bucket exceeds its capacity. Each task handles the buckets of one key range. It resolves hash collisions by
chaining, comparing texts byte for byte, and writes their entries to the index.

Splitting a bucket cannot divide a single key, so a hot key is salted into overflow pages handled by other tasks.
Only the head text of each chain link on such a page is stored, for comparison across the key's pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopledger.functions.columns import nested_literal, fill_null
from hopledger.llm.rows import prepare_lookup_table
from hopledger.session import cut_lineage, new_scratch_path, get_shuffle_partitions

# Caps the size of the directory, which is sent to every task, and of the histogram used to build it.
MAX_DEPTH = 20

_BUCKETS_PER_TASK = 4
_EXTRA_DEPTH = 3
_DIRECTORY_SCHEMA = "array<struct<depth: int, prefix: int, rows_before: long>>"


class Bucket(NamedTuple):
    """A hash bucket for keys whose first ``depth`` bits equal ``prefix``, with the row count of preceding buckets."""

    depth: int
    prefix: int
    rows_before: int


def build_hash_directory(histogram: Sequence[int], capacity: int) -> list[Bucket]:
    """Return the bucket for each directory slot, given the row count per key range at the maximum depth."""
    max_depth = len(histogram).bit_length() - 1
    row_offsets = [0, *accumulate(histogram)]

    def make_bucket(depth: int, prefix: int) -> Bucket:
        return Bucket(depth, prefix, row_offsets[prefix << (max_depth - depth)])

    def needs_split(bucket: Bucket) -> bool:
        return (
            bucket.depth < max_depth
            and make_bucket(bucket.depth, bucket.prefix + 1).rows_before
            - bucket.rows_before
            > capacity
        )

    directory = [make_bucket(0, 0)]
    while any(map(needs_split, directory)):
        directory = [
            (
                make_bucket(bucket.depth + 1, 2 * bucket.prefix + bit)
                if needs_split(bucket)
                else bucket
            )
            for bucket in directory
            for bit in (0, 1)
        ]
    return directory


def _key(text: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits)


def _build_collision_chains(routed: DataFrame, num_partitions: int) -> DataFrame:
    """Partition by ``owner``, assign each text a ``link`` in its key's chain, and add each link's head and size."""
    chain_cols = ["owner", "key", "page"]
    partitioned = routed.repartitionById(num_partitions, "owner").sortWithinPartitions(
        *chain_cols, "text", F.desc("doc_id")
    )
    text_window = Window.partitionBy(*chain_cols, "text").orderBy(F.desc("doc_id"))
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned.withColumns(
        {
            "link": F.dense_rank().over(
                Window.partitionBy(*chain_cols).orderBy("text")
            ),
            "is_head": F.row_number().over(text_window) == 1,
            "head_id": F.max("doc_id").over(unbounded_window),
            "link_size": F.count("*").over(unbounded_window),
        }
    )


@dataclass(frozen=True)
class TextIndex:
    """A hash index stored under ``path``: a directory, plus one entry per document in files sorted by key."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        capacity: int | None = None,
        key_bits: int = 62,
    ) -> TextIndex:
        """Build an index of ``doc_id`` and ``text`` at a new path. The texts are shuffled once.

        ``capacity`` is the number of rows per bucket; the default gives each task several buckets. Neither
        ``capacity`` nor ``key_bits`` affects which texts are identified as duplicates.
        """
        spark = documents.sparkSession
        num_partitions = get_shuffle_partitions(documents.sparkSession)
        text = fill_null("text", "")
        keyed = documents.select(
            "doc_id", text.alias("text"), _key(text, key_bits).alias("key")
        )
        total_rows = max(1, documents.count())
        capacity = capacity or math.ceil(
            total_rows / (num_partitions * _BUCKETS_PER_TASK)
        )
        max_depth = min(
            MAX_DEPTH, key_bits, (total_rows // capacity).bit_length() + _EXTRA_DEPTH
        )

        key_counts = cut_lineage(keyed.groupBy("key").count())
        is_hot_key = F.col("count") > capacity
        hot_keys = prepare_lookup_table(
            key_counts.where(is_hot_key).select(
                "key", F.ceil(F.col("count") / capacity).alias("pages")
            )
        )
        prefix_counts = dict(
            key_counts.where(~is_hot_key)
            .groupBy(F.shiftright("key", key_bits - max_depth))
            .sum("count")
            .collect()
        )
        buckets = build_hash_directory(
            [prefix_counts.get(prefix, 0) for prefix in range(1 << max_depth)], capacity
        )
        directory = nested_literal(
            [bucket._asdict() for bucket in buckets], _DIRECTORY_SCHEMA
        )
        slot_shift = key_bits - (len(buckets).bit_length() - 1)

        page = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("pages"))
        base_partition = F.floor(
            F.col("bucket.rows_before")
            * (num_partitions / max(1, sum(prefix_counts.values())))
        )
        routed = (
            keyed.withColumn(
                "bucket", directory[F.shiftright("key", slot_shift).cast("int")]
            )
            .join(hot_keys, "key", "left")
            .withColumn("page", page)
            .withColumn(
                "owner",
                F.pmod(
                    base_partition + fill_null("page", 0), F.lit(num_partitions)
                ).cast("int"),
            )
            .select(
                "owner",
                "bucket.depth",
                "bucket.prefix",
                "key",
                "page",
                "doc_id",
                "text",
            )
        )
        page_text = F.when(F.col("is_head") & F.col("page").isNotNull(), F.col("text"))
        entries = _build_collision_chains(routed, num_partitions).withColumns(
            {"text_sha256": F.sha2("text", 256), "text": page_text}
        )
        entries.drop("owner").write.parquet(f"{path}/entries")
        layout = (
            directory.alias("buckets"),
            F.lit(key_bits).alias("key_bits"),
            F.lit(slot_shift).alias("slot_shift"),
        )
        spark.range(1, numPartitions=1).select(*layout).write.parquet(
            f"{path}/directory"
        )
        return cls(spark, path)

    def entries(self) -> DataFrame:
        """Read each document's bucket (``depth``, ``prefix``), ``key``, nullable overflow ``page`` and chain ``link``."""
        return self.spark.read.parquet(f"{self.path}/entries")

    def ids_of(self, text: str) -> DataFrame:
        """Look up the ``doc_id`` of each entry with this text's SHA-256, reading only the bucket for its key."""
        layout = self.spark.read.parquet(f"{self.path}/directory").first()
        key = self.spark.range(1).select(_key(F.lit(text), layout.key_bits)).first()[0]
        bucket = layout.buckets[key >> layout.slot_shift]
        chain = self.entries().where(
            f"depth = {bucket.depth} AND prefix = {bucket.prefix} AND key = {key}"
        )
        return chain.where(F.col("text_sha256") == F.sha2(F.lit(text), 256)).select(
            "doc_id"
        )

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document."""
        entries = self.entries()
        join_keys = ["key", "page", "link"]
        # Window partitions stay small: a text has one head per overflow page, and only a few pages per task.
        text_window = Window.partitionBy("key", "text")
        overflow_groups = entries.where("text IS NOT NULL").select(
            F.struct(*join_keys).alias("place"),
            F.max(F.struct("head_id", "page")).over(text_window).alias("best"),
            F.sum("link_size").over(text_window).alias("size"),
        )
        return entries.join(
            prepare_lookup_table(overflow_groups),
            F.struct(*join_keys) == F.col("place"),
            "left",
        ).select(
            "doc_id",
            F.coalesce("best.head_id", "head_id").alias("keep_id"),
            F.coalesce("size", "link_size").alias("group_size"),
            (F.col("is_head") & F.col("page").eqNullSafe(F.col("best.page"))).alias(
                "kept"
            ),
            "text_sha256",
        )


def find_exact_duplicates(
    documents: DataFrame, index_path: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is kept: the one with
    the largest id, even if that row is itself duplicated. Null ids rank lowest. Other columns are ignored.
    Texts are never truncated, and empty input gives an empty result.
    The index is persisted under ``index_path``, by default in the session's shared scratch directory.
    """
    return TextIndex.build(
        documents, index_path or new_scratch_path(documents.sparkSession, "text-index")
    ).verdicts()
