"""Parsers for feeds and snapshots in JSON Lines format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null, with_defaults
from hopledger.schemas import ATTEMPT_KEY, FEATURES_TYPE, FEED_SCHEMAS, SNAPSHOT_SCHEMAS

CORRUPT_RECORD_COLUMN = "torn_line"

# In JSON, a node's features are encoded as an object keyed by feature bit.
_FEATURES_BY_BIT = (
    "map<string, struct<feature_name: string, is_required: boolean, is_known: boolean>>"
)

# Fields that identify and order a message in its feed. A record missing any of them is treated as corrupt.
_REQUIRED_FIELDS = {
    "forward_feed": ("seq", "timestamp_ns"),
    "htlc_feed": ("timestamp_ns",),
    "channel_feed": ("seq", "received_at"),
    "graph_feed": ("seq", "received_at"),
    "tx_feed": ("seq", "time_stamp", "tx_hash"),
}

# Non-nullable feed columns that a JSON writer omits when they hold the default value.
_OMITTED_WHEN_DEFAULT = {
    "forward_feed": ("chan_id_in", "chan_id_out", "amt_in_msat", "amt_out_msat"),
    "htlc_feed": ("event_type", "kind", *ATTEMPT_KEY),
    "channel_feed": ("event_type",),
    "graph_feed": (),
    "tx_feed": ("is_live", "amount"),
}


def _feature_map_to_array(
    feature_map: Column, cast_key: Callable[[Column], Column]
) -> Column:
    def to_feature_struct(entry: Column) -> Column:
        fields = (
            entry["value"][name].alias(name)
            for name in ("feature_name", "is_required", "is_known")
        )
        return F.struct(cast_key(entry["key"]).alias("feature_bit"), *fields)

    return F.transform(F.map_entries(feature_map), to_feature_struct)


def _with_feature_array(update: Column) -> Column:
    return update.withField(
        "features",
        _feature_map_to_array(update["features"], lambda key: key.try_cast("int")),
    )


def read_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a snapshot with its declared schema. Node features may be an array or an object keyed by feature bit.

    Fails fast on corrupt records, because a missing record would invalidate the whole snapshot.
    """
    options = {"mode": "FAILFAST"}
    df = spark.read.json(
        path, SNAPSHOT_SCHEMAS[name].replace(FEATURES_TYPE, "string"), **options
    )
    if "features" not in df.columns:
        return df
    is_map = F.col("features").startswith("{")
    as_map = F.from_json(F.when(is_map, F.col("features")), _FEATURES_BY_BIT, options)
    as_array = F.from_json(F.when(~is_map, F.col("features")), FEATURES_TYPE, options)
    return df.withColumn(
        "features",
        F.coalesce(
            as_array, _feature_map_to_array(as_map, lambda key: key.cast("int"))
        ),
    )


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse a batch or stream of text lines into the declared schema of ``feed``, plus ``torn_line``.

    ``torn_line`` holds the raw text of truncated, wrongly typed or incomplete records and is null otherwise.
    When it is set, the other columns must not be used; see ``filter_valid_records`` and ``get_corrupt_records``.
    """
    schema = f"{FEED_SCHEMAS[feed].replace(FEATURES_TYPE, _FEATURES_BY_BIT)}, {CORRUPT_RECORD_COLUMN} string"
    message = F.from_json(
        "value", schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )
    # Expand the struct with a generator so downstream filters do not parse the JSON again.
    messages = lines.where(F.trim("value") != "").select(
        "value", F.inline(F.array(message))
    )

    is_invalid = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    for name in _REQUIRED_FIELDS[feed]:
        is_invalid |= F.col(name).isNull()
    if "node_updates" in messages.columns:
        messages = messages.withColumn(
            "node_updates", F.transform("node_updates", _with_feature_array)
        )
        has_invalid_bit = F.exists(
            "node_updates", lambda u: F.exists(u["features"]["feature_bit"], F.isnull)
        )
        is_invalid |= fill_null(has_invalid_bit, False)
    messages = with_defaults(messages, *_OMITTED_WHEN_DEFAULT[feed])
    return messages.withColumn(
        CORRUPT_RECORD_COLUMN, F.when(is_invalid, F.col("value"))
    ).drop("value")


def is_corrupt(messages: DataFrame) -> Column:
    """Return a predicate that matches corrupt records in a feed of any format."""
    return (
        F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        if CORRUPT_RECORD_COLUMN in messages.columns
        else F.lit(False)
    )


def filter_valid_records(messages: DataFrame) -> DataFrame:
    """Return the valid records from a feed of any format."""
    return messages.where(~is_corrupt(messages)).drop(CORRUPT_RECORD_COLUMN)


def get_corrupt_records(messages: DataFrame) -> DataFrame:
    """Return the corrupt records of a parsed feed in the quarantine schema."""
    return (
        messages.where(is_corrupt(messages))
        .select(F.lit("torn line"), CORRUPT_RECORD_COLUMN)
        .toDF("reason", "record")
    )
