"""On-chain wallet balance and address reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.channel_keys import funding_tx_hash
from hopledger.functions.columns import fill_null
from hopledger.functions.times import from_seconds
from hopledger.operators.ordered import OrderedRows
from hopledger.operators.picks import get_earliest_per_key
from hopledger.operators.selection import with_membership


def deduplicate_transactions(tx_feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``tx_hash``, ``seq`` and ``columns`` from the earliest record of each transaction."""
    return get_earliest_per_key(
        tx_feed.select("tx_hash", "seq", *columns), ["tx_hash"], ["seq"]
    )


def compute_running_balance(
    tx_feed: DataFrame, channel_snapshot: DataFrame
) -> DataFrame:
    """Deduplicate transactions, classify them as funding, closing or other, and compute the running balance.

    The balance starts at 0. Amounts already include the fee, which is reported but not subtracted again.
    """
    txs = deduplicate_transactions(tx_feed, "time_stamp", "amount", "total_fees")
    txs = with_membership(
        txs,
        "tx_hash",
        channel_snapshot.select(funding_tx_hash("channel_point")),
        "funds",
    )
    txs = with_membership(
        txs, "tx_hash", channel_snapshot.select("closing_tx_hash"), "closes"
    )
    ledger = OrderedRows.checkpointed(txs, [], ["time_stamp", "seq"]).running_sum(
        balance_sat="amount"
    )
    return ledger.rows.select(
        "tx_hash",
        from_seconds("time_stamp").alias("ts"),
        "amount",
        fill_null("total_fees", 0).alias("fee_sat"),
        F.when(F.col("funds"), "funding")
        .when(F.col("closes"), "closing")
        .otherwise("other")
        .alias("category"),
        "balance_sat",
    )


def find_reused_addresses(tx_feed: DataFrame) -> DataFrame:
    """Find addresses paid by multiple transactions, which makes those transactions publicly linkable."""
    return (
        deduplicate_transactions(tx_feed, "time_stamp", "amount", "dest_addresses")
        .withColumn("address", F.explode(F.array_distinct("dest_addresses")))
        .where(F.col("address") != "")
        .groupBy("address")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(F.col("amount") < 0).alias("spend_count"),
            from_seconds(F.min("time_stamp")).alias("first_ts"),
            from_seconds(F.max("time_stamp")).alias("last_ts"),
        )
        .where(F.col("tx_count") > 1)
    )
