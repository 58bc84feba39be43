"""Tests for WARC archive round trips, record ordering, deterministic output and corruption detection."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException

from hopledger.llm.warc import read_archive, read_manifest, write_archive
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_words, table

SCHEMA = "page_id long, url string, html string"
FILE_BYTES = 12_000


def make_pages() -> list[tuple]:
    # The pages are synthetic. One mimics a WARC record boundary, and another attempts header injection.
    rng = random.Random(1)
    bodies = [
        " ".join(generate_words(rng, 150)) if i % 3 else "<p>not found</p>"
        for i in range(300)
    ]
    rows = [
        (page_id, f"http://host{page_id % 7}.example/{page_id:03}", body)
        for page_id, body in enumerate(bodies)
    ]
    return rows + [
        (300, "http://long.example/", " ".join(generate_words(rng, 12_000))),
        (
            301,
            "http://odd.example/",
            "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
        ),
        (302, "http://odd.example/\r\nWARC-Type: revisit ü", None),
        (-303, None, ""),
        (None, "http://odd.example/no-id", "<p>not found</p>"),
        (304, "http://odd.example/twice", "twice"),
        (304, "http://odd.example/twice", "twice"),
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_archive(
        table(spark, make_pages(), SCHEMA),
        str(archive_dir),
        shards=3,
        file_bytes=FILE_BYTES,
    )
    return archive_dir


def test_round_trips_all_pages_and_deduplicates_payloads(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in make_pages()]
    assert_same_rows([(row.page_id, bytes(row.payload)) for row in records], payloads)
    assert all(row.payload_bytes == len(row.payload) for row in records)
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    assert_same_rows(
        revisits,
        [
            *((page_id, 297) for page_id in range(0, 297, 3)),
            (None, 297),
            (-303, 302),
            (304, 304),
        ],
    )
    urls = {row.page_id: row.url for row in records}
    assert (urls[-303], urls[302]) == (
        "about:blank",
        "http://odd.example/%0D%0AWARC-Type:%20revisit%20%C3%BC",
    )


def test_files_are_sorted_by_url_rolled_by_size_and_listed_in_manifest(spark, archive):
    manifest, urls = sorted(read_manifest(spark, str(archive)).collect()), []
    assert {file.name for file in archive.iterdir()} == {
        entry.file for entry in manifest
    } | {"manifest"}
    for entry in manifest:
        content = (archive / entry.file).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= FILE_BYTES or entry.records == 1
        urls += re.findall(rb"\nWARC-Target-URI: (\S+)", gzip.decompress(content))
    assert len(manifest) > 9 and {entry.shard for entry in manifest} == {0, 1, 2}
    assert len(urls) == len(make_pages()) and all(
        prev <= curr for prev, curr in pairwise(urls)
    )


def test_output_is_independent_of_input_order_and_partitioning(
    spark, archive, tmp_path
):
    reordered_df = table(spark, reversed(make_pages()), SCHEMA).repartition(7)
    manifest_df = write_archive(
        reordered_df, str(tmp_path), shards=3, file_bytes=FILE_BYTES
    )
    assert_same_rows(manifest_df, read_manifest(spark, str(archive)))


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    write_archive(table(spark, rows, SCHEMA), str(tmp_path), min_revisit_bytes=5)
    result = read_archive(spark, str(tmp_path), with_payloads=False).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_same_rows(result, [(1, 4, None), (2, 4, None), (3, 5, 4), (4, 5, None)])


def test_rejects_reading_incomplete_or_overwriting_existing_archive(
    spark, archive, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(table(spark, make_pages()[:2], SCHEMA), str(archive))


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    (tmp_path / "shard-00000-00000-unlisted.warc.gz").write_bytes(
        b"made-up remains of a failed attempt"
    )
    (entry,) = write_archive(
        table(spark, [(1, "a", "original")], SCHEMA), str(tmp_path)
    ).collect()
    assert read_archive(spark, str(tmp_path)).count() == 1
    warc_path = tmp_path / entry.file
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b"original", b"tampered")
        )
    )
    with pytest.raises(Exception, match="damaged WARC record"):
        read_archive(spark, str(tmp_path))
