"""Check landed feeds for replays, conflicts and malformed records before ingestion."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopledger.functions.amounts import sum_or_zero
from hopledger.functions.columns import as_json, with_defaults
from hopledger.operators.joins import allow_skew_join
from hopledger.schemas import FEED_SCHEMAS, FULLY_RESOLVED, OPEN
from hopledger.session import map_concurrently
from hopledger.sources import json_lines, messages
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.messages import CHANNEL_ONEOF_FIELDS, FEED_ORDER
from hopledger.sources.table import Table


class SchemaMismatch(ValueError):
    """Raised when a feed's files do not match its declared schema."""


def check_schema(source: DataFolder, feed: str) -> None:
    """Raise if a Parquet feed has missing or mistyped columns. JSON feeds are validated per line during parsing."""
    if source.has(feed, "json"):
        return
    actual_types = dict(source.read_as_written(feed).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(FEED_SCHEMAS[feed])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{feed}: {'; '.join(mismatches)}")


def _extract_records(raw_df: DataFrame, feed: str) -> DataFrame:
    """Return the records to validate: well-formed messages, or individual channel updates for the gossip feed."""
    valid_df = json_lines.filter_valid_records(raw_df)
    return messages.parse_policy_updates(valid_df) if feed == "graph_feed" else valid_df


def _count_violations(
    df: DataFrame, record: Column, **violations_by_rule: Column
) -> DataFrame:
    """Select ``record`` and one column per rule, counting the record's occurrences that violate that rule."""
    count_columns = (
        count.cast("long").alias(rule) for rule, count in violations_by_rule.items()
    )
    return df.select(record.alias("record"), *count_columns)


def _validate_forwards(feed: DataFrame) -> DataFrame:
    """Count duplicates by ``timestamp_ns``, conflicts with the first occurrence, and fees inconsistent with the amounts."""
    content = F.struct(
        "chan_id_in", "chan_id_out", "amt_in_msat", "amt_out_msat", "fee_msat"
    )
    record_counts_df = with_defaults(feed, "fee_msat").groupBy(*feed.columns).count()
    first_records_df = record_counts_df.groupBy("timestamp_ns").agg(
        F.min(F.struct("seq", content.alias("content"))).alias("first")
    )
    occurrences = F.col("count")
    return _count_violations(
        record_counts_df.join(allow_skew_join(first_records_df), "timestamp_ns"),
        F.struct(*feed.columns),
        forward_replay=occurrences - (F.col("seq") == F.col("first.seq")).cast("long"),
        forward_conflict=F.when(content != F.col("first.content"), occurrences),
        forward_fee=F.when(
            F.col("fee_msat") != F.col("amt_in_msat") - F.col("amt_out_msat"),
            occurrences,
        ),
    )


def _validate_channel_events(feed: DataFrame) -> DataFrame:
    """Flag messages that have an unknown event type or are missing the oneof field required by their type."""
    missing_field_flags = F.array(*(F.isnull(field) for field in CHANNEL_ONEOF_FIELDS))
    return _count_violations(
        feed,
        F.struct(*feed.columns),
        channel_type=~F.col("event_type").between(OPEN, FULLY_RESOLVED),
        channel_member=F.get(missing_field_flags, F.col("event_type").cast("int")),
    )


def _validate_graph_updates(updates: DataFrame) -> DataFrame:
    """Flag channel updates that lack a valid transaction id or a routing policy."""
    return _count_violations(
        updates,
        F.struct(*FEED_ORDER, "entry"),
        graph_txid=F.isnull("chan_point"),
        graph_policy=F.isnull("entry.routing_policy"),
    )


def _validate_transactions(feed: DataFrame) -> DataFrame:
    """Flag duplicate transactions with a later timestamp than the earliest, as they would be stored as separate rows."""
    first_seen_df = allow_skew_join(
        feed.groupBy("tx_hash").agg(F.min("time_stamp").alias("first_time"))
    )
    has_later_timestamp = F.col("time_stamp") > F.col("first_time")
    return _count_violations(
        feed.join(first_seen_df, "tx_hash"),
        F.struct(*feed.columns),
        tx_retimed=has_later_timestamp,
    )


FEED_VALIDATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "forward_feed": _validate_forwards,
    "channel_feed": _validate_channel_events,
    "graph_feed": _validate_graph_updates,
    "tx_feed": _validate_transactions,
}


def get_violations_table(spark: SparkSession, path: str, feed: str) -> Table:
    """Return the table that stores a feed's invalid records as JSON, with the rule name and violation count."""
    return Table(
        spark,
        f"{path}/{feed}",
        "feed string, rule_name string, record string, violations bigint",
    )


def validate_feeds(source: DataFolder, path: str) -> DataFrame:
    """Write invalid records under ``path`` and return the number of checked records and violations per rule.

    JSON lines that do not match their feed's schema are also written, under the rule ``torn_line``. In that case
    ``SchemaMismatch`` is raised after all tables are written, so partial counts are not mistaken for complete ones.
    """

    def validate_feed(feed: str) -> DataFrame:
        check_schema(source, feed)
        raw_df = source.read_feed(feed)
        records_df = _extract_records(raw_df, feed)
        results_df = FEED_VALIDATORS[feed](records_df)
        rules = results_df.drop("record").columns
        violations_df = results_df.unpivot(
            "record", rules, "rule_name", "violations"
        ).where("violations > 0")
        table = get_violations_table(source.spark, path, feed)
        violations_df = violations_df.withColumn("record", as_json("record"))
        is_json = json_lines.CORRUPT_RECORD_COLUMN in raw_df.columns
        if is_json:
            violations_df = violations_df.union(
                json_lines.get_corrupt_records(raw_df).select(
                    "record", F.lit(json_lines.CORRUPT_RECORD_COLUMN), F.lit(1)
                )
            )
        table.replace(violations_df.withColumn("feed", F.lit(feed)))
        if is_json and (
            corrupt_count := table.read()
            .where(F.col("rule_name") == json_lines.CORRUPT_RECORD_COLUMN)
            .count()
        ):
            raise SchemaMismatch(
                f"{feed}: {corrupt_count} lines are cut off, mistyped or incomplete; see {table.path}"
            )
        counts_df = table.read().agg(
            *(
                sum_or_zero("violations", F.col("rule_name") == rule).alias(rule)
                for rule in rules
            )
        )
        summary_df = counts_df.withColumn(
            "checked", records_df.agg(F.count("*")).scalar()
        )
        return summary_df.unpivot("checked", rules, "rule_name", "violations").select(
            "rule_name", "checked", "violations"
        )

    return reduce(
        DataFrame.union, map_concurrently(source.spark, validate_feed, FEED_VALIDATORS)
    )
