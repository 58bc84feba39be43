"""Change data capture: separate changed rows from those that repeat the previous state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.operators.joins import force_skew_join, allow_skew_join
from hopledger.operators.ordered import OrderedRows
from hopledger.operators.picks import HISTORY_ORDER, get_latest_per_key


def detect_changes(
    updates: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the updates whose ``tracked_cols`` differ from the previous update for the same key.

    A key's first update is compared with its single row in ``baseline``, and is kept if there is none.
    """
    initial_state = baseline.select(
        *keys, *tracked_cols, F.lit(False).alias("_is_update")
    )
    timeline = updates.withColumn("_is_update", F.lit(True)).unionByName(
        initial_state, allowMissingColumns=True
    )
    state = F.struct(*tracked_cols)
    with_previous = (
        OrderedRows.checkpointed(timeline, keys, ["_is_update", *order])
        .previous(_was=state)
        .rows
    )
    return with_previous.where(
        F.col("_is_update") & ~state.eqNullSafe(F.col("_was"))
    ).select(*updates.columns)


def diff_against_history(
    snapshot: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the snapshot rows (one per key) that differ from the history as of their ``ts``."""
    state = F.struct(*tracked_cols)
    prior_history = (
        history.join(
            allow_skew_join(snapshot.select(*keys, F.col("ts").alias("_taken_at"))),
            list(keys),
        )
        .where(F.col("ts") <= F.col("_taken_at"))
        .select(*keys, *HISTORY_ORDER, state.alias("_was"))
    )
    joined = snapshot.join(
        get_latest_per_key(force_skew_join(prior_history), keys).select(*keys, "_was"),
        list(keys),
        "left",
    )
    return joined.where(~state.eqNullSafe(F.col("_was"))).select(*snapshot.columns)


def collapse_runs(
    history: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive history rows with equal ``tracked_cols`` into SCD Type 2 intervals.

    Each output row has the keys, the tracked columns, ``run_no`` (1-based), ``valid_from``, ``valid_to``
    (the start of the next run, null for the last) and ``source_rows``.
    """
    state = F.struct(*tracked_cols)
    with_run_no = (
        OrderedRows.of(
            history.select(*keys, *HISTORY_ORDER, *tracked_cols), keys, HISTORY_ORDER
        )
        .previous(_was=state)
        .running_sum(run_no=(~state.eqNullSafe(F.col("_was"))).cast("long"))
        .following(_next_ts="ts")
    )
    return with_run_no.rows.groupBy(*keys, "run_no", *tracked_cols).agg(
        F.min("ts").alias("valid_from"),
        F.when(F.count("_next_ts") == F.count("*"), F.max("_next_ts")).alias(
            "valid_to"
        ),
        F.count("*").alias("source_rows"),
    )
