"""Streaming jobs that process gossip for the whole network, not just our own channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_or_zero
from hopledger.functions.columns import fill_null
from hopledger.operators.picks import get_latest_per_key
from hopledger.operators.small import coalesce_if_small
from hopledger.schemas import POLICY_KEY, POLICY_SETTING_COLUMNS, POLICY_SETTINGS
from hopledger.session import cached, checkpoint_and_count
from hopledger.sources import messages
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.messages import FEED_ORDER, NO_POLICY
from hopledger.sources.table import Table
from hopledger.streaming.runner import StreamJob

_POLICY_COLUMNS = (
    *POLICY_KEY,
    "to_pub_key",
    "capacity",
    "last_update",
    *POLICY_SETTINGS,
)

# Sentinel key for counting updates that are no longer attributed to a node. Real keys are never empty.
_UNATTRIBUTED_KEY = ""


class NetworkPolicies(StreamJob):
    """Maintains the current fee policy of every channel direction in the network, seeded from ``edge_snapshot``.

    The policy with the greatest ``last_update`` is kept, with ties broken by latest arrival. Closed
    channels are stored as tombstones, so that a late update cannot reinsert them.
    """

    feed, name = "graph_feed", "network_policies"

    def __init__(self, path: str, edge_snapshot: DataFrame):
        super().__init__(path)
        spark = edge_snapshot.sparkSession
        schema = f"""
            chan_id bigint, announcing_pub_key string, to_pub_key string, capacity bigint, last_update bigint,
            {POLICY_SETTING_COLUMNS}, ts timestamp_ntz, feed_seq bigint, feed_pos int"""
        self._policies = KeyedTable(spark, f"{path}/{self.name}", schema, POLICY_KEY)
        self._closed = Table(
            spark, f"{path}/closed_channels", "chan_id bigint", sort_key=["chan_id"]
        )
        self._policies.initialize(
            messages.explode_directed_policies(edge_snapshot).select(*_POLICY_COLUMNS)
        )

    def read_stream(self, source: DataFolder) -> DataFrame:
        return source.stream(self.feed).drop("node_updates")

    def apply(self, batch: DataFrame, label: str) -> None:
        closed_ids = batch.select(F.inline("closed_chans")).select(
            fill_null("chan_id", 0).alias("chan_id")
        )
        self._closed.append(closed_ids.distinct(), label)
        updates = messages.parse_policy_updates(batch).where(
            ~F.col("defect").eqNullSafe(NO_POLICY)
        )
        # Checkpoint the keys: each lookup evaluates them several times and would re-parse the whole batch each time.
        chan_ids = coalesce_if_small(
            *checkpoint_and_count(
                updates.select("chan_id").union(closed_ids).distinct()
            )
        )
        existing = self._policies.lookup(chan_ids)
        candidates = existing.unionByName(updates.select(*existing.columns))
        latest = get_latest_per_key(
            candidates, POLICY_KEY, ["last_update", *FEED_ORDER]
        )
        self._policies.swap(
            existing,
            latest.join(self._closed.read_matching(chan_ids), "chan_id", "left_anti"),
            label,
        )

    def read(self) -> DataFrame:
        """Return the current policies."""
        return self._policies.read().select(*_POLICY_COLUMNS)


class GossipHeavyHitters(StreamJob):
    """Finds the nodes that send at least ``1 / one_in`` of all policy updates.

    The state is a Misra-Gries summary of ``4 * one_in`` counters, regardless of the number of nodes. Each
    batch's exact counts are merged in, then the largest count that does not fit is subtracted from every
    counter. A node is undercounted by at most ``unattributed updates / (counters + 1)``
    (Agarwal et al., Mergeable Summaries, 2012).
    """

    feed, name = "graph_feed", "gossip_heavy_hitters"
    rereads_batches = False

    def __init__(self, path: str, spark: SparkSession, one_in: int = 500):
        super().__init__(path)
        self.summary = Table(
            spark, f"{path}/{self.name}", "pub_key string, updates bigint"
        )
        self._one_in = one_in
        self._counters = 4 * one_in

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        senders = raw_batch.select(
            F.explode("channel_updates.advertising_node").alias("pub_key")
        )
        return senders.where(F.col("pub_key") != _UNATTRIBUTED_KEY).withColumn(
            "updates", F.lit(1)
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        with cached(
            _sum_updates_by_node(self.summary.read().unionByName(batch))
        ) as counts:
            ranked = counts.where(F.col("pub_key") != _UNATTRIBUTED_KEY).orderBy(
                F.desc("updates")
            )
            largest_evicted = ranked.offset(self._counters).first()
            decrement = F.least(
                "updates", F.lit(largest_evicted.updates if largest_evicted else 0)
            )
            decremented = counts.withColumn("updates", F.col("updates") - decrement)
            unattributed = counts.select(F.lit(_UNATTRIBUTED_KEY), decrement)
            self.summary.replace(
                _sum_updates_by_node(
                    decremented.union(unattributed).where("updates > 0")
                ),
                label,
            )

    def read(self) -> DataFrame:
        """Return every node that may have reached the threshold, with a lower bound on its update count."""
        summary = self.summary.read()
        unattributed = summary.agg(
            sum_or_zero("updates", F.col("pub_key") == _UNATTRIBUTED_KEY)
        ).scalar()
        upper_bound = F.col("updates") + F.ceil(unattributed / (self._counters + 1))
        nodes = summary.where(F.col("pub_key") != _UNATTRIBUTED_KEY)
        nodes_with_total = nodes.withColumn(
            "total_updates", summary.agg(F.sum("updates")).scalar()
        )
        return nodes_with_total.where(
            upper_bound * self._one_in >= F.col("total_updates")
        )


def _sum_updates_by_node(counts: DataFrame) -> DataFrame:
    return counts.groupBy("pub_key").agg(F.sum("updates").alias("updates"))
