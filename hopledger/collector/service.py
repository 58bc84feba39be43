"""Entry point for the collector service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.collector.imports import bootstrap
from hopledger.collector.preparation import prepare_warehouse
from hopledger.schemas import SNAPSHOT_SCHEMAS, STORED_SCHEMAS
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.table import compute_content_label
from hopledger.sources.warehouse import IMPORTED, INGESTED, Warehouse
from hopledger.streaming import ingest
from hopledger.streaming.gossip_ingest import NodeIngest, PolicyIngest
from hopledger.streaming.runner import POLL_INTERVAL, run_streams_concurrently


def run_collector(
    source: DataFolder, warehouse: Warehouse, interval: str | None = POLL_INTERVAL
) -> None:
    """Migrate the tables, import the snapshots, then stream all five feeds concurrently.

    With ``interval=None``, return once the feeds are drained. If a stream fails, the others are stopped
    and its error is raised. After any shutdown, a restart resumes where processing left off.
    The warehouse's known peers and open channels are updated from the channel feed.
    """
    prepare_warehouse(warehouse, source, *STORED_SCHEMAS)
    # Skip snapshots that were already imported, since they would be diffed against newer data from the feeds.
    label = compute_content_label("snapshots", *map(source.read, SNAPSHOT_SCHEMAS))
    if not warehouse.open_channels.has(label):
        bootstrap(warehouse, source, label)
    streams = (
        PolicyIngest(warehouse, source),
        NodeIngest(warehouse, source),
        ingest.ForwardIngest(warehouse),
        ingest.ChannelIngest(warehouse),
        ingest.HtlcIngest(warehouse),
        ingest.TransactionIngest(warehouse),
    )
    run_streams_concurrently(streams, source, interval)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the pre-existing, imported, ingested and total row counts and the time range of each table."""
    origin = F.col("origin")
    aggregations = (
        F.count_if(origin.isNull()).alias("rows_before"),
        F.count_if(origin == IMPORTED).alias("rows_imported"),
        F.count_if(origin == INGESTED).alias("rows_ingested"),
        F.count("*").alias("rows_after"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    tables = warehouse.series().items()
    return reduce(
        DataFrame.union,
        (
            table.read().agg(F.lit(name).alias("table_name"), *aggregations)
            for name, table in tables
        ),
    )
