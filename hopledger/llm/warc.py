"""Write pages to sharded WARC archives and read them back.

Output is deterministic: the same pages and settings produce the same bytes regardless of input partitioning or
task retries. A file is renamed to its final name only when complete, and the archive becomes visible once Spark
commits its manifest. Readers rely only on the manifest, so they never see files left by failed attempts.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopledger.functions.columns import nested_literal, fill_null
from hopledger.llm.rows import prepare_lookup_table, deterministic_uniform
from hopledger.llm.warc_records import (
    build_warcinfo_member,
    build_page_member,
    read_pages,
)
from hopledger.operators.ordered import find_slice_index
from hopledger.session import cut_lineage, store_with_metrics, get_shuffle_partitions
from hopledger.sources.files import Folder

_MANIFEST_SCHEMA = "file string, shard long, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, original_id string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BATCH_ROWS = 256
_BATCH_BYTES = 8 << 20


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a ``key`` column that sorts pages by URL, id and content hash."""
    payload = fill_null("html", "").cast("binary").alias("payload")
    df = pages.select(F.col("page_id").cast("long"), "url", payload).withColumn(
        "content", F.sha2("payload", 256)
    )
    sortable_id = fill_null(
        F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0"), ""
    )
    return df.withColumn(
        "key", F.concat_ws("\0", fill_null("url", ""), sortable_id, "content")
    )


def _build_range_partitioner(
    metadata: DataFrame, total_bytes: int, shards: int
) -> Column:
    """Range-partition keys into shards of similar byte size. Spark's own range sampling differs between runs."""
    probability = (F.col("size") + _HEADER_BYTES) * (
        shards * _SAMPLES_PER_SHARD / total_bytes
    )
    sample = sorted(
        row.key
        for row in metadata.where(deterministic_uniform("key") < probability)
        .select("key")
        .distinct()
        .collect()
    )
    bounds = [
        sample[len(sample) * shard // shards] for shard in range(1, shards) if sample
    ]
    return (
        find_slice_index(
            F.col("key"), nested_literal(bounds, "array<string>"), len(bounds)
        )
        if bounds
        else F.lit(0)
    )


def _find_revisit_originals(metadata: DataFrame) -> DataFrame:
    """Map each ``key`` with a duplicated payload to the ``original`` record that will store that payload."""
    original = F.max(F.struct("page_id", "key", "url")).alias("original")
    duplicates = (
        metadata.groupBy("content")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        metadata.join(cut_lineage(duplicates), "content")
        .select("key", "original")
        .distinct()
    )


def _serialize_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Yield a WARC record for each page. Any revisit marker row must directly precede the pages with its key."""
    for key, group in groupby(rows, itemgetter("key")):
        original, copy_counter = None, count()
        for row in group:
            if row["original"]:
                original = f"{row['original']['key']}#0", row["original"]["url"]
                continue
            name = f"{key}#{next(copy_counter)}"
            refers_to = original if original and original[0] != name else None
            yield build_page_member(
                name, date, row["page_id"], row["url"], row["payload"], refers_to
            )


def _write_shard(
    uri: str, shard: int, members: Iterator[bytes], file_bytes: int, date: str
) -> Iterator[dict]:
    """Write a shard's files and yield their manifest rows. Roll over to a new file when a record would not fit."""
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    file_counter = count()
    member = next(members, None)
    while member:
        stem = f"shard-{shard:05}-{next(file_counter):05}"
        temp_path = f"{directory}/.{stem}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_member(
            f"{stem}#{hashlib.sha256(member).hexdigest()}", date
        )
        checksum = hashlib.sha256(warcinfo)
        num_records = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            size = file.write(warcinfo)
            while member and (not num_records or size + len(member) <= file_bytes):
                checksum.update(member)
                size, num_records, member = (
                    size + file.write(member),
                    num_records + 1,
                    next(members, None),
                )
        # The file name includes the checksum, so the move can only overwrite an identical file.
        name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{directory}/{name}")
        yield {
            "file": name,
            "shard": shard,
            "records": num_records,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }


def write_archive(
    pages: DataFrame,
    path: str,
    shards: int | None = None,
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its manifest.

    Records are sorted by URL and id across ``shards``, by default one per shuffle partition. A file's compressed
    size exceeds ``file_bytes`` only if it holds a single page. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response record and all others, including duplicates of
    that row, become revisit records. All records are dated ``captured_at`` in UTC. The path must be on a file
    system accessible to both Spark and PyArrow.

    Null HTML becomes an empty payload, a null id ranks lowest, and a null or empty URL becomes ``about:blank``.
    Spaces, control and non-ASCII characters in URLs are percent-encoded. Other columns are ignored, payloads
    are never truncated, and empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    shards = shards or get_shuffle_partitions(spark)
    uri = Folder(spark, path).uri
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    keyed_pages = _with_sort_key(pages)
    metadata = keyed_pages.withColumn("size", F.length("payload")).drop("payload")
    metadata, total_bytes = store_with_metrics(
        metadata, fill_null(F.sum(F.col("size") + _HEADER_BYTES), 1)
    )
    # Union the revisit markers into the sorted rows to avoid a join against the payloads.
    revisit_markers = _find_revisit_originals(
        metadata.where(F.col("size") >= min_revisit_bytes)
    )
    combined_df = keyed_pages.drop("content").unionByName(
        revisit_markers, allowMissingColumns=True
    )
    combined_df = combined_df.withColumn(
        "shard", _build_range_partitioner(metadata, total_bytes, shards)
    )
    sorted_df = combined_df.repartitionById(shards, "shard").sortWithinPartitions(
        "key", F.isnull("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        for shard, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
        ):
            yield pa.RecordBatch.from_pylist(
                list(
                    _write_shard(
                        uri, shard, _serialize_records(rows, date), file_bytes, date
                    )
                )
            )

    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
        f"{path}/manifest"
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file`` of a committed archive with its ``shard``, page ``records``, ``bytes`` and ``sha256``."""
    if not Folder(spark, path).has("manifest/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/manifest")


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive's page records without resolving revisits. A digest mismatch or missing record fails the job."""
    manifest = read_manifest(spark, path)
    uri = Folder(spark, path).uri
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_file(entry: dict) -> Iterator[dict]:
        fs, directory = FileSystem.from_uri(uri)
        num_records = 0
        with fs.open_input_stream(
            f"{directory}/{entry['file']}", compression="gzip"
        ) as file:
            for num_records, record in enumerate(
                read_pages(io.BufferedReader(file, 1 << 20)), 1
            ):
                yield record if with_payloads else record | {"payload": None}
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {num_records} of its {entry['records']} records"
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in (
            record
            for batch in batches
            for entry in batch.to_pylist()
            for record in read_file(entry)
        ):
            buffer.append(record)
            buffer_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, schema
    )


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive's pages. Each revisit gets its payload from the response whose page id is in ``refers_to``."""
    records = cut_lineage(read_records(spark, path, with_payloads))
    responses = records.where("original_id IS NULL")
    revisits = records.where("original_id IS NOT NULL")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload_bytes", "payload"
    )
    originals = originals.join(
        prepare_lookup_table(revisits.select("original_id").distinct()), "original_id"
    )
    resolved = revisits.drop("payload_bytes", "payload").join(
        originals, "original_id", "left"
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        *columns, *["payload"] * with_payloads
    )
