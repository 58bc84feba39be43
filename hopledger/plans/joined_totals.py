"""Forwarding totals that reproduce the fan-out of a naive join between forwards and the event histories.

That join counts a forward once per event of its channel, so a closed channel shows twice its
traffic, and it duplicates a result row for every alias the peer has had. Legacy dashboards can keep
using these totals; new code should use ``forwarding``, which counts each forward once.

The join itself is never executed. Forwards are pre-aggregated per channel, and the sums are multiplied by
the number of rows that each channel would have matched.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import to_sat
from hopledger.functions.columns import fill_null
from hopledger.functions.times import Instant
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.picks import HISTORY_ORDER
from hopledger.operators.selection import Ids, collect_pushdown_keys, filter_by_ids
from hopledger.plans.forwarding import (
    measures_in_msat,
    collect_channel_ids,
    aggregate_by_side,
)

_SIDE_MEASURES = ("amount_msat", "fee_msat", "forward_count")


@dataclass(frozen=True)
class JoinedTotals:
    """Forwarding totals for a given strategy of joining the node history.

    ``aliases`` has one row per reported ``pub_key`` and ``alias``, with the number of node rows it
    represents (``alias_rows``). Each aggregation method takes an optional inclusive time range and ID list.
    """

    forwards: DataFrame
    channel_event: DataFrame
    aliases: DataFrame
    unnamed_channel: str = ""
    unnamed_peer: str = ""

    @classmethod
    def per_alias(
        cls, forwards: DataFrame, channel_event: DataFrame, node_event: DataFrame
    ) -> JoinedTotals:
        """Join each peer's distinct aliases, producing a row with the full totals for every alias."""
        aliases = (
            node_event.select("pub_key", "alias")
            .distinct()
            .withColumn("alias_rows", F.lit(1))
        )
        return cls(forwards, channel_event, aliases)

    @classmethod
    def per_announcement(
        cls, forwards: DataFrame, channel_event: DataFrame, node_event: DataFrame
    ) -> JoinedTotals:
        """Join each peer's full history (version 1), using the latest alias and scaling by announcement count."""
        aliases = node_event.groupBy("pub_key").agg(
            F.max_by("alias", F.struct(*HISTORY_ORDER)).alias("alias"),
            F.count("*").alias("alias_rows"),
        )
        return cls(
            forwards,
            channel_event,
            aliases,
            unnamed_channel="Not found",
            unnamed_peer="???",
        )

    def by_channel(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        chan_ids: Ids | None = None,
    ) -> DataFrame:
        """Return one row per combination of a channel's inbound and outbound (peer, alias) groups."""
        matches = self._channel_matches()
        totals = (
            aggregate_by_side(self.forwards, start, end, chan_ids)
            .groupBy("chan_id")
            .agg(*measures_in_msat())
        )
        for side in ("in", "out"):
            totals = _join_active_side(totals, matches, "chan_id", side)
        return totals.select(
            "chan_id",
            F.coalesce("alias_in", "alias_out", F.lit(self.unnamed_channel)).alias(
                "alias"
            ),
            *_multiplied("in", fill_null("copies_in", 1)),
            *_multiplied("out", fill_null("copies_out", 1)),
            F.coalesce("pub_key_in", "pub_key_out").alias("pub_key"),
        )

    def by_peer(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        pub_keys: Ids | None = None,
    ) -> DataFrame:
        """Return one row per combination of a peer's inbound and outbound aliases.

        Channels without events are grouped under a null ``pub_key``, with a separate row for each side.
        ``chan_ids`` lists the inbound channels, or the outbound ones if there are none.
        """
        null_peer_side = F.when(F.col("pub_key").isNull(), F.col("is_out"))
        totals = (
            self._peer_uses(start, end, pub_keys)
            .groupBy("pub_key", null_peer_side.alias("lone_side"))
            .agg(
                collect_channel_ids(~F.col("is_out")).alias("chan_ids_in"),
                collect_channel_ids(F.col("is_out")).alias("chan_ids_out"),
                *measures_in_msat(),
            )
        )
        for side in ("in", "out"):
            totals = _join_active_side(totals, self.aliases, "pub_key", side)
        return totals.select(
            "pub_key",
            F.when(F.col("count_in") > 0, F.col("chan_ids_in"))
            .otherwise(F.col("chan_ids_out"))
            .alias("chan_ids"),
            F.coalesce("alias_in", "alias_out", F.lit(self.unnamed_peer)).alias(
                "alias"
            ),
            *_multiplied("in", fill_null("alias_rows_in", 1)),
            *_multiplied("out", fill_null("alias_rows_out", 1)),
        )

    def sides_by_channel(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        chan_ids: Ids | None = None,
    ) -> DataFrame:
        """Return the groups that ``by_channel`` combines, one row per direction, channel, peer and alias."""
        totals = aggregate_by_side(self.forwards, start, end, chan_ids)
        return totals.join(self._channel_matches(), "chan_id", "left").select(
            _direction(),
            "chan_id",
            "pub_key",
            "alias",
            *_scale_side_measures(fill_null("copies", 1)),
        )

    def sides_by_peer(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        pub_keys: Ids | None = None,
    ) -> DataFrame:
        """Return the groups that ``by_peer`` combines, one row per direction, peer and alias."""
        return (
            self._peer_uses(start, end, pub_keys)
            .groupBy("pub_key", "is_out")
            .agg(
                collect_channel_ids().alias("chan_ids"),
                *(F.sum(name).alias(name) for name in _SIDE_MEASURES),
            )
            .join(self.aliases, "pub_key", "left")
            .select(
                _direction(),
                "pub_key",
                "alias",
                "chan_ids",
                *_scale_side_measures(fill_null("alias_rows", 1)),
            )
        )

    def _event_counts(self) -> DataFrame:
        return self.channel_event.groupBy("chan_id", "pub_key").agg(
            F.count("*").alias("events")
        )

    def _channel_matches(self) -> DataFrame:
        matches = self._event_counts().join(
            allow_skew_join(self.aliases), "pub_key", "left"
        )
        return matches.withColumn(
            "copies", F.col("events") * fill_null("alias_rows", 1)
        )

    def _peer_uses(
        self, start: Instant | None, end: Instant | None, pub_keys: Ids | None
    ) -> DataFrame:
        chan_ids = None
        if isinstance(pub_keys, Collection):
            # Forwards have no peer column, so only a list of channel IDs can be pushed down to the scan.
            pushdown_keys = collect_pushdown_keys(
                filter_by_ids(self.channel_event, "pub_key", pub_keys).select("chan_id")
            )
            chan_ids = (
                None
                if pushdown_keys is None
                else [row.chan_id for row in pushdown_keys]
            )
        totals = aggregate_by_side(self.forwards, start, end, chan_ids).join(
            self._event_counts(), "chan_id", "left"
        )
        scaled_measures = {
            name: F.col(name) * fill_null("events", 1) for name in _SIDE_MEASURES
        }
        return filter_by_ids(totals, "pub_key", pub_keys).withColumns(scaled_measures)


def _join_active_side(
    totals: DataFrame, matches: DataFrame, join_key: str, side: str
) -> DataFrame:
    """Left join ``matches`` to the totals that have traffic on ``side``, suffixing the joined columns with the side."""
    suffixed = matches.toDF(*(f"{name}_{side}" for name in matches.columns))
    return totals.join(
        suffixed,
        (F.col(join_key) == F.col(f"{join_key}_{side}")) & (F.col(f"count_{side}") > 0),
        "left",
    )


def _multiplied(side: str, multiplier: Column) -> list[Column]:
    return [
        to_sat(F.col(f"amount_{side}") * multiplier).alias(f"amount_{side}"),
        to_sat(F.col(f"fee_{side}") * multiplier).alias(f"fee_{side}"),
        (F.col(f"count_{side}") * multiplier).alias(f"count_{side}"),
    ]


def _scale_side_measures(multiplier: Column) -> list[Column]:
    return [
        to_sat(F.col("amount_msat") * multiplier).alias("amount_sat"),
        to_sat(F.col("fee_msat") * multiplier).alias("fee_sat"),
        (F.col("forward_count") * multiplier).alias("forward_count"),
    ]


def _direction() -> Column:
    return F.when(F.col("is_out"), "out").otherwise("in").alias("direction")
