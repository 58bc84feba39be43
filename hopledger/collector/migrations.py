"""Schema migrations for the two event tables.

======= ================================== ==========================
version ``channel_event``                  ``htlc_event``
======= ================================== ==========================
1       ``type`` as string                 no type column
2       ``event_type`` as string           ``event_type`` as string
3       smallint, plus ``imported``        smallint
======= ================================== ==========================

A migration rewrites the table once, regardless of how many versions it spans. The data and schema version
are committed atomically, so an interrupted run leaves the last committed version intact and can be retried.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.sources.table import Table
from hopledger.sources.warehouse import (
    EVENT_SCHEMA_VERSION,
    Warehouse,
    to_quarantine_records,
)


@dataclass(frozen=True)
class MigrationStep:
    """Upgrade and downgrade transformations between two consecutive schema versions."""

    up: Callable[[DataFrame], DataFrame]
    down: Callable[[DataFrame], DataFrame]


def type_as_number(events: DataFrame) -> DataFrame:
    """Cast ``event_type`` from string to smallint. Invalid values become null."""
    return events.withColumn("event_type", F.col("event_type").try_cast("smallint"))


def type_as_text(events: DataFrame) -> DataFrame:
    """Cast a numeric ``event_type`` to string."""
    return events.withColumn("event_type", F.col("event_type").cast("string"))


# Migration steps for each table, in order: version 1 to 2, then 2 to 3.
MIGRATION_STEPS = {
    "channel_event": (
        MigrationStep(
            up=lambda events: events.withColumnRenamed("type", "event_type"),
            down=lambda events: events.withColumnRenamed("event_type", "type"),
        ),
        MigrationStep(
            up=lambda events: type_as_number(events).withColumn(
                "imported", F.lit(False)
            ),
            down=lambda events: type_as_text(events).drop("imported"),
        ),
    ),
    "htlc_event": (
        MigrationStep(
            up=lambda events: events.withColumn(
                "event_type", F.get_json_object("payload", "$.event_type")
            ),
            down=lambda events: events.drop("event_type"),
        ),
        MigrationStep(up=type_as_number, down=type_as_text),
    ),
}


def infer_schema_version(events: DataFrame) -> int:
    """Infer the schema version of events that have no version metadata."""
    event_type_dtype = dict(events.dtypes).get("event_type")
    return {None: 1, "string": 2}.get(event_type_dtype, EVENT_SCHEMA_VERSION)


def get_table_at_version(warehouse: Warehouse, table_name: str, version: int) -> Table:
    """Return an event table with the declared schema for the given version."""
    current_table = warehouse.series()[table_name]
    if not 1 <= version <= current_table.version:
        raise ValueError(f"{table_name} has no schema version {version}")
    empty_df = current_table.empty()
    for step in reversed(MIGRATION_STEPS[table_name][version - 1 :]):
        empty_df = step.down(empty_df)
    return replace(current_table, schema=empty_df.schema.toDDL(), version=version)


def get_table_at_stored_version(warehouse: Warehouse, table_name: str) -> Table:
    """Return an event table with the schema for its stored version."""
    return get_table_at_version(
        warehouse, table_name, warehouse.series()[table_name].stored_version()
    )


def upgrade(warehouse: Warehouse, table_name: str) -> None:
    """Upgrade an event table to the current version, quarantining rows whose type is not a valid smallint."""
    target_table = warehouse.series()[table_name]
    if target_table.stored_version() == target_table.version:
        return
    stored_table = get_table_at_stored_version(warehouse, table_name)
    events = stored_table.read().withColumn("original", F.struct(*stored_table.columns))
    for step in MIGRATION_STEPS[table_name][stored_table.version - 1 :]:
        events = step.up(events)
    is_rejected = F.col("event_type").isNull()
    rejected_df = to_quarantine_records(
        events.where(is_rejected).select("original.*"),
        "event type is not a small integer",
    )
    _get_quarantine_table(warehouse, table_name).append(
        rejected_df, f"before-{stored_table.next_number()}"
    )
    target_table.replace(events.where(~is_rejected))


def downgrade(warehouse: Warehouse, table_name: str) -> Table:
    """Downgrade an event table by one version, preserving all rows, and return the downgraded table."""
    stored_table = get_table_at_stored_version(warehouse, table_name)
    target_table = get_table_at_version(warehouse, table_name, stored_table.version - 1)
    target_table.replace(
        MIGRATION_STEPS[table_name][target_table.version - 1].down(stored_table.read())
    )
    return target_table


def build_upgrade_report(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Union an upgraded table with its quarantined rows, which have a null type and are flagged as ``rejected``."""
    table = warehouse.series()[table_name]
    events = table.read()
    record_schema = events.drop("event_type").schema
    rejected_df = (
        _get_quarantine_table(warehouse, table_name)
        .read()
        .select(F.from_json("record", record_schema).alias("row"))
        .select("row.*")
    )
    if "imported" in rejected_df.columns:
        rejected_df = rejected_df.withColumn("imported", fill_null("imported", False))
    return events.unionByName(table.padded(rejected_df)).withColumn(
        "rejected", F.col("event_type").isNull()
    )


def _get_quarantine_table(warehouse: Warehouse, table_name: str) -> Table:
    return warehouse.quarantine(f"{table_name}_upgrade")
