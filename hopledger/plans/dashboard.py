"""Dashboard queries: aggregated forwards as a nested response, and the weekly peer report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import percent, int_div
from hopledger.functions.columns import fill_null
from hopledger.functions.times import Instant, from_seconds, hours_interval, instant
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.ordered import OrderedRows
from hopledger.operators.selection import Ids
from hopledger.plans.channels import get_channel_peers
from hopledger.plans.forwarding import MEASURES, get_channel_tags, aggregate_by_tag
from hopledger.plans.joined_totals import JoinedTotals
from hopledger.plans.nodes import get_current_aliases

LABEL_LENGTH = 20


class GroupType(IntEnum):
    """The dimension that a response is grouped by."""

    CHANNEL = 0
    PEER = 1
    TAG = 2


@dataclass(frozen=True)
class ForwardsRequest:
    """A request for forwarding totals. Time bounds are inclusive epoch seconds.

    ``from_ts`` 0 means no lower bound and ``to_ts`` 0 means now. Empty ``ids`` selects all groups. A tag can
    have any number of channels, so tag results are paginated with ``page_channels`` channels per page.
    """

    group_type: GroupType | None = None
    from_ts: int = 0
    to_ts: int = 0
    ids: Ids = ()
    page_channels: int = 100

    def __post_init__(self) -> None:
        if self.group_type not in list(GroupType):
            raise ValueError(
                f"a request needs a group type (channel, peer or tag), not {self.group_type!r}"
            )

    def time_range(self, now: Instant | None = None) -> tuple[Instant | None, Instant]:
        """Return the inclusive start and end of the requested time range."""
        start = from_seconds(F.lit(self.from_ts)) if self.from_ts else None
        return start, (
            from_seconds(F.lit(self.to_ts)) if self.to_ts else _resolve_now(now)
        )

    def wanted_ids(self) -> Ids | None:
        """Return the ids to filter by, or ``None`` to select all groups."""
        is_empty = (
            self.ids.isEmpty() if isinstance(self.ids, DataFrame) else not self.ids
        )
        return None if is_empty else self.ids


def aggregate_forwards(
    request: ForwardsRequest,
    forwards: DataFrame,
    channel_event: DataFrame,
    node_event: DataFrame,
    channel_snapshot: DataFrame | None = None,
    now: Instant | None = None,
) -> DataFrame:
    """Aggregate forwards into one row per requested group, each with an array of its channels.

    Channel and peer groups use the totals from ``JoinedTotals.per_alias``. Tag groups count each
    forward once and require ``channel_snapshot``, which stores the tags. They have one row per
    zero-based ``page``, each repeating the totals for the whole tag.
    """
    start, end = request.time_range(now)
    ids = request.wanted_ids()
    empty_tags = F.array().cast("array<string>")
    if request.group_type == GroupType.CHANNEL:
        groups = JoinedTotals.per_alias(forwards, channel_event, node_event).by_channel(
            start, end, ids
        )
        id_col = "chan_id"
        name_col = "alias"
        channels = F.array(_channel_info(F.col("chan_id"), empty_tags))
    elif request.group_type == GroupType.PEER:
        groups = JoinedTotals.per_alias(forwards, channel_event, node_event).by_peer(
            start, end, ids
        )
        id_col, name_col = "pub_key", "alias"
        channels = F.transform(
            "chan_ids", lambda chan_id: _channel_info(chan_id, empty_tags)
        )
    elif channel_snapshot is None:
        raise ValueError("a tag request needs the channel snapshot")
    else:
        members = _collect_tag_members(
            channel_snapshot, channel_event, node_event, request.page_channels
        )
        groups = members.join(
            allow_skew_join(
                aggregate_by_tag(forwards, channel_snapshot, start, end, ids)
            ),
            "tag",
        )
        id_col = "tag"
        name_col = "tag"
        channels = F.col("members")
    return groups.select(
        F.lit(request.from_ts).cast("long").alias("from_ts"),
        F.lit(request.to_ts).cast("long").alias("to_ts"),
        F.lit(int(request.group_type)).alias("group_type"),
        F.col(id_col).cast("string").alias("group_id"),
        F.col(name_col).alias("group_name"),
        channels.alias("channels"),
        *MEASURES,
        *(["page"] if request.group_type == GroupType.TAG else []),
    )


def build_forwarding_report(
    forwards: DataFrame,
    channel_event: DataFrame,
    node_event: DataFrame,
    now: Instant | None = None,
    days: int = 7,
) -> DataFrame:
    """Return per-peer totals for the last ``days`` days, with a display name and inbound/outbound percentages."""
    end = _resolve_now(now)
    peers = JoinedTotals.per_alias(forwards, channel_event, node_event).by_peer(
        end - hours_interval(24 * days), end
    )
    name = F.when(F.col("alias") != "", F.col("alias")).otherwise(F.col("pub_key"))
    truncated_name = F.concat(F.substring(name, 1, LABEL_LENGTH), F.lit("..."))

    def sum_sides(measure: str) -> Column:
        return F.col(f"{measure}_in") + F.col(f"{measure}_out")

    return peers.select(
        F.col("pub_key").alias("group_id"),
        F.when(F.length(name) > LABEL_LENGTH, truncated_name)
        .otherwise(name)
        .alias("display_name"),
        *MEASURES,
        sum_sides("amount").alias("amount_total"),
        sum_sides("count").alias("count_total"),
        *(
            percent(f"{measure}_{side}", sum_sides(measure)).alias(
                f"{measure}_{side}_pct"
            )
            for measure in ("amount", "fee", "count")
            for side in ("in", "out")
        ),
    )


def _resolve_now(now: Instant | None) -> Column:
    return instant(datetime.now(timezone.utc) if now is None else now)


def _channel_info(chan_id: Column, tags: Column) -> Column:
    return F.struct(chan_id.alias("chan_id"), "alias", "pub_key", tags.alias("tags"))


def _collect_tag_members(
    channel_snapshot: DataFrame,
    channel_event: DataFrame,
    node_event: DataFrame,
    page_size: int,
) -> DataFrame:
    enriched_channels = (
        get_channel_tags(channel_snapshot)
        .groupBy("chan_id")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
        .join(get_channel_peers(channel_event), "chan_id", "left")
        .join(allow_skew_join(get_current_aliases(node_event)), "pub_key", "left")
        .withColumn("alias", fill_null("alias", ""))
    )
    member = _channel_info(F.col("chan_id"), F.col("tags"))
    ordered = OrderedRows.checkpointed(
        enriched_channels.withColumn("tag", F.explode("tags")), ["tag"], ["chan_id"]
    )
    paginated = ordered.running_sum(place=F.lit(1)).rows.withColumn(
        "page", int_div(F.col("place") - 1, page_size)
    )
    return paginated.groupBy("tag", "page").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
