"""Test that table writes are atomic and idempotent and do not affect other partitions."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hopledger.functions.times import from_seconds
from hopledger.plans import jobs
from hopledger.session import new_scratch_path
from hopledger.sources.commits import numbered
from hopledger.sources.files import Folder
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.table import Table
from tests.compare import assert_same_rows
from tests.faults import CRASH_MESSAGE, crashing_after
from tests.work_done import count_scanned_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), "id bigint, ts timestamp_ntz", "ts", row_id="id"
    )


@pytest.fixture
def days(spark):
    """Return a function that builds one row per day for a range of days since the Unix epoch."""
    return lambda *bounds: spark.range(*bounds).withColumn(
        "ts", from_seconds(F.col("id") * 86_400)
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == ["id", "ts"]
    assert ids(table.read()) == []


def test_append_is_idempotent_per_label(table, days):
    for label in ("first", "first", "second"):
        table.append(days(2), label)
    assert ids(table.read()) == [0, 0, 1, 1]
    assert ids(table.added_by("second")) == [0, 1]


def test_failed_write_leaves_table_unchanged(table, days, tmp_path):
    table.append(days(1), "good")
    with pytest.raises(Exception, match="broken row"):
        table.append(
            days(100).where(F.assert_true(F.col("id") < 99, "broken row").isNull()),
            "bad",
        )
    with crashing_after(0, under=tmp_path), pytest.raises(OSError, match=CRASH_MESSAGE):
        table.replace(days(5, 6))
    assert ids(table.read()) == [0]
    assert not table.has("bad")


def test_time_range_reads_prune_partitions(table, days, tmp_path):
    table.append(days(90), "quarter")
    # Corrupt the February partition so that any read that does not prune it fails.
    (february_file,) = tmp_path.glob("table/*/period=1970-02-01/*.parquet")
    february_file.write_bytes(b"no longer Parquet")
    assert ids(table.read(datetime(1970, 3, 1), datetime(1970, 3, 2))) == [59, 60]
    assert ids(table.read_near(days(5, 90, 70), margin=timedelta(days=1))) == [
        4,
        5,
        6,
        74,
        75,
        76,
    ]
    assert ids(table.read_newest_period()) == list(range(59, 90))


def test_retracted_rows_stay_deleted_after_compaction(table, days):
    table.append(days(3), "first")
    table.append(days(3, 4), "second", withdraw=days(1, 2))
    assert_same_rows(table.changes_by("second").select("id", "sign"), [(3, 1), (1, -1)])
    table.compact()
    table.append(days(3), "first")
    assert ids(table.read()) == [0, 2, 3]
    assert (len(table.commits()), len(table.superseded())) == (1, 2)


def test_small_appends_are_compacted_without_rewriting_other_commits(
    table, days, monkeypatch
):
    monkeypatch.setattr("hopledger.sources.table.MERGE_WIDTH", 2)
    table.replace(days(2), "start")
    for day in range(2, 7):
        table.append(
            days(day, day + 1), f"day-{day}", withdraw=days(1) if day == 3 else None
        )

    first_commit, merged_commit, last_commit = table.commits()
    assert (first_commit.label, merged_commit.is_append, last_commit.label) == (
        "start",
        False,
        "day-6",
    )
    assert ids(table.added_last()) == [6]
    table.append(days(2, 3), "day-2")
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert ids(table.read()) == [1, 2, 3, 4, 5, 6]


def test_committed_batches_are_tracked_in_bounded_metadata(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), "id bigint")
    with monkeypatch.context() as patch:
        patch.setattr("hopledger.sources.table.MERGE_WIDTH", 2)
        for batch_id in range(9):
            table.append(
                spark.range(batch_id, batch_id + 1), numbered("batch", batch_id)
            )
            patch.setattr(
                Folder,
                "names",
                lambda *_: pytest.fail("a write listed the table's folders"),
            )
        table.compact()
    (latest_commit,) = table.commits()
    for folder in set(tmp_path.glob("commit=*")) - {tmp_path / latest_commit.folder}:
        shutil.rmtree(folder)
    assert (tmp_path / latest_commit.folder / "_record.json").read_text().count(
        "batch"
    ) == 1

    # Truncate the latest-commit pointer file to simulate a partial write.
    (tmp_path / "_newest.json").write_text('["commit=0')
    for batch_id in (3, 8, 9):
        table.append(spark.range(batch_id, batch_id + 1), numbered("batch", batch_id))
    assert ids(table.read()) == list(range(10))


def test_point_lookup_scan_size_does_not_scale_with_table_size(spark, tmp_path):
    def measure_lookup_scan(table_size):
        counters = KeyedTable(
            spark, str(tmp_path / str(table_size)), "id bigint, n bigint", ["id"]
        )
        counters.initialize(
            spark.range(table_size).selectExpr(
                f"id * 7919 % {table_size} AS id", "1L AS n"
            )
        )
        matched_df = counters.lookup(spark.range(5, table_size, table_size // 2))
        assert matched_df.count() == 2
        return count_scanned_rows(matched_df)

    assert (
        measure_lookup_scan(3_000_000) <= 1.5 * measure_lookup_scan(300_000) < 100_000
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hopledger.sources.table.MERGE_WIDTH", 2)
    counters = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])

    def make_df(values):
        return spark.sql(f"VALUES {values} AS rows (key, n)")

    counters.initialize(make_df("('a', 1L), ('b', 2L), ('c', 3L)"))
    counters.initialize(make_df("('ignored', 1L)"))
    counters.swap(
        counters.read().where("key <> 'c'"), make_df("('a', 1L), ('d', 4L)"), "swap"
    )
    assert_same_rows(
        counters.revisions.added_by("swap").select("key"), [("b",), ("d",)]
    )
    for _ in range(2):
        counters.add(make_df("('a', 10L), ('c', -3L)"), "add")
    counters.upsert(make_df("('d', 5L)"), "upsert")
    assert_same_rows(counters.read(), [("a", 11), ("d", 5)])
    assert len(counters.revisions.commits()) == 2
    assert counters.revisions.read().where("_deleted").isEmpty()


def test_small_updates_do_not_rewrite_large_keyed_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hopledger.sources.table.MERGE_WIDTH", 2)
    counters = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    counters.initialize(spark.range(100).selectExpr("id", "1L AS n"))
    for i in range(3):
        counters.add(spark.range(2).selectExpr("id", "1L AS n"), f"write-{i}")

    first_commit, merged_commit, _ = counters.revisions.commits()
    assert first_commit.number == 1
    assert_same_rows(
        counters.revisions.added_by(merged_commit.label).select("id", "n"),
        [(0, 3), (1, 3)],
    )
    assert_same_rows(counters.read().groupBy("n").count(), [(1, 98), (4, 2)])


def test_read_returns_latest_revision_after_first_commit_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hopledger.sources.table.MERGE_WIDTH", 2)
    counters = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    for n in range(3):
        counters.upsert(spark.sql(f"SELECT 'a' AS key, {n}L AS n"), f"write-{n}")
    assert_same_rows(counters.read(), [("a", 2)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
