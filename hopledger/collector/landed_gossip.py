"""Summarize gossip messages landed as JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.sources import json_lines
from hopledger.sources.table import Table


def summarize_messages(graph_feed_df: DataFrame) -> DataFrame:
    """Return the entry counts, feature bits and maximum channel id of each gossip message in a batch or stream."""

    def count_entries(column_name: str) -> Column:
        return fill_null(F.array_size(column_name), 0)

    feature_bits = F.flatten(
        F.array_compact(
            F.transform(
                "node_updates", lambda update: update["features"]["feature_bit"]
            )
        )
    )
    return graph_feed_df.select(
        "seq",
        "received_at",
        count_entries("node_updates").alias("node_count"),
        count_entries("channel_updates").alias("channel_count"),
        count_entries("closed_chans").alias("closed_count"),
        F.sort_array(F.array_distinct(F.coalesce(feature_bits, F.array()))).alias(
            "feature_bits"
        ),
        F.array_max(
            F.transform(
                "channel_updates.chan_id", lambda chan_id: fill_null(chan_id, 0)
            )
        ).alias("max_chan_id"),
    )


def summarize_landed_gossip(lines_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Parse JSON lines, overwrite ``quarantine_table`` with the corrupt records and summarize the valid ones."""
    parsed_df = json_lines.parse_feed(lines_df, "graph_feed")
    quarantine_table.replace(json_lines.get_corrupt_records(parsed_df))
    return summarize_messages(json_lines.filter_valid_records(parsed_df))
