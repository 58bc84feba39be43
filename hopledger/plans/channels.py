"""Queries over the channel event history: open channels, peers, lifecycles and payload fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions import channel_keys
from hopledger.functions.columns import fill_null
from hopledger.functions.times import micros_between
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.picks import HISTORY_ORDER, get_latest_per_key
from hopledger.schemas import CLOSED, FULLY_RESOLVED, OPEN, PENDING_OPEN

_PAYLOAD_FIELDS = """struct<
    capacity: bigint, local_balance: bigint, remote_balance: bigint, initiator: boolean,
    settled_balance: bigint, close_type: int, closing_tx_hash: string>"""


def filter_open_close_events(channel_event: DataFrame) -> DataFrame:
    """Return open and close events, which contain the channel's id and peer."""
    return channel_event.where(F.col("event_type").isin(OPEN, CLOSED))


def get_latest_channel_states(channel_event: DataFrame) -> DataFrame:
    """Return the latest open or close event for each channel point."""
    columns = (
        "chan_point",
        "event_type",
        "chan_id",
        "pub_key",
        "imported",
        *HISTORY_ORDER,
    )
    return get_latest_per_key(
        filter_open_close_events(channel_event).select(*columns), ["chan_point"]
    )


def open_channels(channel_event: DataFrame) -> DataFrame:
    """Return channels whose latest open or close event is an open."""
    is_open = F.col("event_type") == OPEN
    return (
        get_latest_channel_states(channel_event)
        .where(is_open)
        .select("chan_point", "chan_id", "pub_key", "ts", "imported")
    )


def get_channel_peers(channel_event: DataFrame) -> DataFrame:
    """Return the current ``pub_key`` for each ``chan_id``, excluding the sentinel id 0 (no channel)."""
    events = filter_open_close_events(channel_event).where(F.col("chan_id") != 0)
    return events.groupBy("chan_id").agg(
        F.max_by("pub_key", F.struct(*HISTORY_ORDER)).alias("pub_key")
    )


def with_peer(
    df: DataFrame,
    peers: DataFrame,
    channel_col: str = "chan_id",
    peer_col: str = "pub_key",
) -> DataFrame:
    """Add the peer of ``channel_col`` as ``peer_col``, defaulting to '' for channels missing from ``peers``."""
    lookup = peers.select(
        F.col("chan_id").alias(channel_col), F.col("pub_key").alias(peer_col)
    )
    return df.join(allow_skew_join(lookup), channel_col, "left").withColumn(
        peer_col, fill_null(peer_col, "")
    )


def known_peers(channel_event: DataFrame) -> DataFrame:
    """Return each current or former peer with its channel count and first and last event timestamps."""
    return (
        filter_open_close_events(channel_event)
        .groupBy("pub_key")
        .agg(
            F.count_distinct("chan_point").alias("channels"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def get_channel_pub_keys(channel_event: DataFrame) -> DataFrame:
    """Return the distinct non-empty node public keys across all event types."""
    return channel_event.select("pub_key").where(F.col("pub_key") != "").distinct()


def deduplicate_channel_snapshot(channel_snapshot: DataFrame) -> DataFrame:
    """Deduplicate the snapshot by channel point, preferring closed rows over open ones."""
    return get_latest_per_key(channel_snapshot, ["channel_point"], ["is_closed"])


def get_snapshot_open_channels(channel_snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's distinct open channels, filling null local balances with 0."""
    open_df = channel_snapshot.where(~F.col("is_closed")).withColumn(
        "local_balance", fill_null("local_balance", 0)
    )
    return open_df.select(
        "channel_point", "chan_id", "remote_pubkey", "capacity", "local_balance"
    ).distinct()


def detect_snapshot_drift(
    channel_event: DataFrame, channel_snapshot: DataFrame
) -> DataFrame:
    """Return channels whose state (open, closed or absent) differs between the event history and the snapshot."""

    def to_state_label(is_closed: Column) -> Column:
        return F.when(is_closed, "closed").when(~is_closed, "open").otherwise("absent")

    snapshot_states = deduplicate_channel_snapshot(
        channel_snapshot.select("channel_point", "is_closed", "capacity")
    )
    return (
        get_latest_channel_states(channel_event)
        .join(
            snapshot_states.withColumnRenamed("channel_point", "chan_point"),
            "chan_point",
            "full",
        )
        .select(
            "chan_point",
            to_state_label(F.col("event_type") == CLOSED).alias("stored_state"),
            to_state_label(F.col("is_closed")).alias("listed_state"),
            "capacity",
        )
        .where(F.col("stored_state") != F.col("listed_state"))
    )


def compute_lifecycles(channel_event: DataFrame) -> DataFrame:
    """Compute each channel's furthest lifecycle stage, stage start timestamps and stage durations.

    Imported events only have the import timestamp, so they affect the stage but not timestamps or durations.
    """
    stages = {
        "pending": PENDING_OPEN,
        "open": OPEN,
        "closed": CLOSED,
        "resolved": FULLY_RESOLVED,
    }
    stage_rank = F.array_position(
        F.lit(list(stages.values())), F.col("event_type").cast("int")
    ).cast("int")

    def stage_start_ts(event_type: int) -> Column:
        return F.min(
            F.when(
                (F.col("event_type") == event_type) & ~F.col("imported"), F.col("ts")
            )
        )

    def duration_us(start_col: str, end_col: str) -> Column:
        return F.when(
            F.col(start_col) <= F.col(end_col), micros_between(start_col, end_col)
        )

    return (
        channel_event.where(
            (F.col("chan_point") != "") & F.col("event_type").isin(*stages.values())
        )
        .groupBy("chan_point")
        .agg(
            F.element_at(F.lit(list(stages)), F.max(stage_rank)).alias("stage"),
            *(
                stage_start_ts(event_type).alias(f"{stage}_ts")
                for stage, event_type in stages.items()
            ),
        )
        .withColumns(
            {
                "confirm_us": duration_us("pending_ts", "open_ts"),
                "lifetime_us": duration_us("open_ts", "closed_ts"),
                "resolve_us": duration_us("closed_ts", "resolved_ts"),
            }
        )
    )


def extract_payload_fields(channel_event: DataFrame) -> DataFrame:
    """Extract capacity, balances and close details from the JSON payload of each open or close event.

    Imported payloads have the channel at the JSON root; live payloads wrap it in an envelope.
    """
    is_open = F.col("event_type") == OPEN
    live_path = F.when(is_open, "$.Channel.OpenChannel").otherwise(
        "$.Channel.ClosedChannel"
    )
    json_path = F.when(F.col("imported"), "$").otherwise(live_path)
    is_parsed = F.col("channel").isNotNull()

    def extract_field(
        name: str, default: bool | int | str, condition: Column
    ) -> Column:
        return F.when(condition, fill_null(f"channel.{name}", default)).alias(name)

    return (
        filter_open_close_events(channel_event)
        .withColumn(
            "channel",
            F.try_variant_get(F.try_parse_json("payload"), json_path, _PAYLOAD_FIELDS),
        )
        .select(
            "seq",
            "event_type",
            "chan_point",
            is_parsed.alias("readable"),
            extract_field("capacity", 0, is_parsed),
            extract_field("local_balance", 0, is_parsed & is_open),
            extract_field("remote_balance", 0, is_parsed & is_open),
            extract_field("initiator", False, is_parsed & is_open),
            extract_field("settled_balance", 0, is_parsed & ~is_open),
            extract_field("close_type", 0, is_parsed & ~is_open),
            extract_field("closing_tx_hash", "", is_parsed & ~is_open),
        )
    )


def decode_edge_keys(edge_snapshot: DataFrame) -> DataFrame:
    """Decode each edge's on-chain position and convert its channel point to the byte format used by the feeds."""
    return edge_snapshot.select(
        "channel_id",
        *channel_keys.decode_channel_id("channel_id"),
        channel_keys.is_channel_point("chan_point").alias("is_valid"),
        channel_keys.funding_txid_bytes("chan_point").alias("funding_txid_bytes"),
        channel_keys.output_index("chan_point").alias("output_index"),
        channel_keys.normalize_channel_point("chan_point").alias("canonical_point"),
    )
