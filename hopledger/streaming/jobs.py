"""Entry points that run a streaming job until its feed is drained and return its output table.

Tables and checkpoints are written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Rerunning a job with the same ``output`` resumes it. To consume a feed continuously, call ``start``
on the job's class instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.collector.preparation import open_warehouse
from hopledger.functions.announcements import announcement_summary_columns
from hopledger.plans.nodes import get_own_nodes
from hopledger.schemas import POLICY_KEY, POLICY_SETTINGS
from hopledger.session import new_scratch_path
from hopledger.sources.data_folder import DataFolder, load_tables
from hopledger.sources.warehouse import exclude_ingested_rows
from hopledger.streaming import alerts, gossip, ingest, live_sets, relevance, totals
from hopledger.streaming.gossip_ingest import NodeIngest, PolicyIngest
from hopledger.streaming.runner import StreamJob


def _run_to_completion(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    job.drain(DataFolder(spark, data_dir))
    return job.read()


def _gossip_position() -> list[Column]:
    return [F.col("feed_seq").alias("seq"), F.col("feed_pos").alias("pos"), F.col("ts")]


def _select_node_entries(df: DataFrame) -> DataFrame:
    return df.select(*_gossip_position(), "pub_key", *announcement_summary_columns())


def _select_policy_entries(df: DataFrame) -> DataFrame:
    return df.select(
        *_gossip_position(), *POLICY_KEY, "chan_point", "outbound", *POLICY_SETTINGS
    )


def _channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_ingested_rows(*load_tables(spark, data_dir, "channel_event"))


def _load_gossip_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    graph_feed, node_snapshot, channel_feed = load_tables(
        spark, data_dir, "graph_feed", "node_snapshot", "channel_feed"
    )
    return [
        graph_feed,
        get_own_nodes(node_snapshot),
        _channel_history(spark, data_dir),
        channel_feed,
    ]


def ingest_forwards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the forwarding history, deduplicating forwards across polls.

    The deduplication key is the nanosecond timestamp, and the first record to arrive is kept. Returns the added rows.
    """
    job = ingest.ForwardIngest(open_warehouse(spark, data_dir, output, "forwards"))
    return _run_to_completion(job, spark, data_dir).drop("origin", "feed_seq")


def ingest_channel_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each channel lifecycle message as an event with a human-readable channel point.

    Returns the added events with the ``seq`` of their source message. Malformed transaction ids are quarantined.
    """
    job = ingest.ChannelIngest(open_warehouse(spark, data_dir, output))
    events = _run_to_completion(job, spark, data_dir).withColumn(
        "seq", F.col("feed_seq")
    )
    return events.select(
        "seq",
        "ts",
        "event_type",
        "chan_id",
        "chan_point",
        "pub_key",
        "imported",
        "payload",
    )


def ingest_htlc_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest every HTLC (payment attempt) event, including the full message as JSON.

    The node cannot replay this feed, so no events are deduplicated or dropped.
    """
    job = ingest.HtlcIngest(open_warehouse(spark, data_dir, output))
    return _run_to_completion(job, spark, data_dir).drop("origin")


def ingest_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the wallet's full transaction list, then ingest its live transactions.

    The sources overlap, so records are deduplicated by time and hash. The first is stored and never updated.
    """
    job = ingest.TransactionIngest(open_warehouse(spark, data_dir, output))
    return _run_to_completion(job, spark, data_dir).drop(
        "origin", "feed_seq", "is_live"
    )


def ingest_node_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest gossip announcements that change an attribute of our own nodes or peers.

    Nearly all gossip is duplicated or about untracked nodes. Returns the stored entries with their feed
    position.
    """
    warehouse = open_warehouse(spark, data_dir, output, "node_event")
    job = NodeIngest(
        warehouse, DataFolder(spark, data_dir), _channel_history(spark, data_dir)
    )
    return _select_node_entries(_run_to_completion(job, spark, data_dir))


def ingest_policy_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest fee policy changes from gossip for our channels that were open at the time of the update.

    Fees are later audited against this history. Returns the stored entries with their feed
    position.
    """
    warehouse = open_warehouse(spark, data_dir, output, "routing_policy")
    job = PolicyIngest(
        warehouse, DataFolder(spark, data_dir), _channel_history(spark, data_dir)
    )
    return _select_policy_entries(_run_to_completion(job, spark, data_dir))


def relevant_node_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all announcements by our own nodes and peers in the available gossip, including duplicates.

    Use it to debug why an announcement was or was not stored.
    """
    return _select_node_entries(
        relevance.get_relevant_node_updates(*_load_gossip_inputs(spark, data_dir))
    )


def relevant_policy_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all policy updates for our open channels in the available gossip, including duplicates.

    Use it to debug why a policy was or was not stored.
    """
    return _select_policy_entries(
        relevance.get_relevant_policy_updates(*_load_gossip_inputs(spark, data_dir))
    )


def live_open_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of channel open status, initialized from the history and updated from the feed.

    ``is_open`` reflects the latest message, while ``is_listed`` toggles on every message. A mismatch indicates
    a duplicate or missing message.
    """
    path = output or new_scratch_path(spark, "open-channels")
    return _run_to_completion(
        live_sets.LiveOpenChannels(path, _channel_history(spark, data_dir)),
        spark,
        data_dir,
    )


def live_known_peers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of all peers we have opened a channel with and their first-seen timestamps.

    These are the nodes whose announcements are worth storing, so closing a channel does not remove its peer.
    """
    path = output or new_scratch_path(spark, "known-peers")
    return _run_to_completion(
        live_sets.LiveKnownPeers(path, _channel_history(spark, data_dir)),
        spark,
        data_dir,
    )


def stream_peer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate inbound and outbound amounts, fees and forward counts per peer.

    A dashboard can read the totals at any time without scanning the forwards.
    """
    path = output or new_scratch_path(spark, "peer-totals")
    return _run_to_completion(
        totals.PeerTotals(path, DataFolder(spark, data_dir)), spark, data_dir
    )


def stream_hourly_forwards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate forwards by outgoing channel and clock hour.

    Hourly windows are never finalized: a forward that arrives days late still updates its window.
    """
    return _run_to_completion(
        totals.HourlyForwards(output or new_scratch_path(spark, "hourly"), spark),
        spark,
        data_dir,
    )


def stream_stuck_htlcs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of forwarding attempts that were pending for more than ten minutes.

    A stuck attempt locks up funds. The alert is retracted if a late event shows that the attempt resolved in
    time.
    """
    return _run_to_completion(
        alerts.StuckHtlcDetector(output or new_scratch_path(spark, "stuck"), spark),
        spark,
        data_dir,
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of bursts of ten or more failures on one incoming channel, with gaps of at most a minute.

    A burst suggests that someone is probing our balances or jamming our channels.
    """
    return _run_to_completion(
        alerts.FailureBurstDetector(output or new_scratch_path(spark, "bursts"), spark),
        spark,
        data_dir,
    )


def stream_flapping_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the hours in which a channel went inactive at least three times.

    Senders avoid unreliable channels, so these are candidates for closing.
    """
    return _run_to_completion(
        alerts.FlappingChannelDetector(
            output or new_scratch_path(spark, "flapping"), spark
        ),
        spark,
        data_dir,
    )


def stream_network_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the current fee policy for every channel direction in the network.

    The table is initialized from the graph snapshot and updated from gossip. Closed channels are removed permanently.
    """
    path = output or new_scratch_path(spark, "network-policies")
    return _run_to_completion(
        gossip.NetworkPolicies(path, *load_tables(spark, data_dir, "edge_snapshot")),
        spark,
        data_dir,
    )


def approx_gossip_heavy_hitters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate which nodes send at least one in 500 of all policy updates.

    These nodes are candidates for rate limiting. State size is fixed regardless of the number of nodes.
    """
    return _run_to_completion(
        gossip.GossipHeavyHitters(output or new_scratch_path(spark, "talkers"), spark),
        spark,
        data_dir,
    )
