"""Warehouse tables populated by the collector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.columns import as_json, fill_null
from hopledger.operators.picks import get_earliest_per_key
from hopledger.operators.small import coalesce_if_small
from hopledger.schemas import STORED_SCHEMAS
from hopledger.session import cached
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.table import Table

# Values of the origin column. Rows migrated from a legacy store have a null origin.
IMPORTED, INGESTED = "imported", "ingested"

EVENT_SCHEMA_VERSION = 3

# feed_seq and feed_pos identify an ingested row's source message and the entry within it.
PROVENANCE_COLUMNS = "origin string, feed_seq bigint"


class Warehouse:
    """Six time-series tables under one folder, plus the known peer, open channel and quarantine tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

        def build_table(name: str, provenance: str, **options: str | int) -> Table:
            return Table(
                spark,
                f"{path}/{name}",
                f"{STORED_SCHEMAS[name]}, {provenance}",
                "ts",
                **options,
            )

        self.forwards = build_table(
            "forwards", PROVENANCE_COLUMNS, grain="week", row_id="feed_seq"
        )
        self.channel_event = build_table(
            "channel_event", PROVENANCE_COLUMNS, version=EVENT_SCHEMA_VERSION
        )
        self.node_event = build_table(
            "node_event", f"{PROVENANCE_COLUMNS}, feed_pos int", row_id="seq"
        )
        self.routing_policy = build_table(
            "routing_policy", f"{PROVENANCE_COLUMNS}, feed_pos int", row_id="seq"
        )
        self.htlc_event = build_table(
            "htlc_event", "origin string", grain="week", version=EVENT_SCHEMA_VERSION
        )
        self.tx = build_table(
            "tx", f"{PROVENANCE_COLUMNS}, is_live boolean", row_id="feed_seq"
        )
        self.known_peers = KeyedTable(
            spark, f"{path}/known_peers", "pub_key string", ["pub_key"]
        )
        self.open_channels = KeyedTable(
            spark,
            f"{path}/open_channels",
            "chan_point string, chan_id bigint",
            ["chan_point"],
        )

    def series(self) -> dict[str, Table]:
        """Return the six time-series tables, keyed by name."""
        return {name: getattr(self, name) for name in STORED_SCHEMAS}

    def quarantine(self, name: str) -> Table:
        """Return the table of records rejected by step ``name``, with their rejection reasons."""
        return quarantine_table(self.spark, self.path, name)

    def heard(self, name: str) -> Table:
        """Return the archive of valid ``node_event`` or ``routing_policy`` gossip, kept in case it becomes relevant."""
        return Table(
            self.spark, f"{self.path}/heard/{name}", self.series()[name].schema, "ts"
        )

    def tables(self) -> list[Table | KeyedTable]:
        """Return every table that a running collector writes to."""
        auxiliary_tables = [
            table
            for name in STORED_SCHEMAS
            for table in (self.quarantine(name), self.heard(name))
        ]
        return [
            *self.series().values(),
            self.known_peers,
            self.open_channels,
            *filter(Table.exists, auxiliary_tables),
        ]


def quarantine_table(spark: SparkSession, path: str, name: str) -> Table:
    """Return the table of rejected records and reasons for step ``name`` of the job that writes to ``path``."""
    return Table(spark, f"{path}/quarantine/{name}", "reason string, record string")


def exclude_ingested_rows(df: DataFrame) -> DataFrame:
    """Filter out rows ingested from the feed, for jobs that read the feed directly."""
    return df.where(F.col("feed_seq").isNull()) if "feed_seq" in df.columns else df


def forward_ledger(spark: SparkSession, path: str) -> Table:
    """Return a job's own table of the forwards it has counted. Populate it with ``append_deduplicated``."""
    return Table(
        spark,
        path,
        f"{STORED_SCHEMAS['forwards']}, feed_seq bigint",
        "ts",
        grain="week",
        row_id="feed_seq",
    )


def to_quarantine_records(df: DataFrame, reason: str | Column) -> DataFrame:
    """Convert ``df`` to the quarantine schema: the rejection reason and the full record as JSON."""
    return df.select(
        F.lit(reason).alias("reason"), as_json(F.struct(*df.columns)).alias("record")
    )


def append_history(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    label: str,
    deletes: DataFrame | None = None,
) -> None:
    """Append to a history table, assigning ``seq`` values above the stored ones, sorted by ``order_by``."""
    last_seq = (
        coalesce_if_small(table.added_last()).agg(fill_null(F.max("seq"), 0)).scalar()
    )
    ordered = (
        coalesce_if_small(df)
        .orderBy(*order_by)
        .withColumn("seq", last_seq + 1 + F.monotonically_increasing_id())
    )
    table.append(ordered, label, deletes, is_sorted=True)


def append_deduplicated(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    label: str,
    order_by: Sequence[str] = ("feed_seq",),
) -> None:
    """Deduplicate on ``key``, keeping the first row by ``order_by``, and append the rows with new keys.

    The key must determine the row's timestamp. Stored rows that did not come from the feed are never replaced.
    Those that did are replaced by an earlier duplicate, so the result is independent of file processing order.
    """
    if table.has(label):
        return
    deduped = get_earliest_per_key(df, key, order_by)
    if not table.exists():
        table.append(deduped, label)
        return
    key = list(key)
    existing = (
        table.read_near(df)
        .join(deduped, key, "left_semi")
        .select(*key, F.struct(*table.columns).alias("held"))
    )
    is_new = F.col("held").isNull()
    is_earlier = F.col("held.feed_seq").isNotNull() & (
        F.struct(*order_by) < F.struct(*(f"held.{c}" for c in order_by))
    )
    with cached(
        deduped.join(existing, key, "left").where(is_new | is_earlier)
    ) as upserts:
        table.append(upserts, label, withdraw=upserts.where(~is_new).select("held.*"))
