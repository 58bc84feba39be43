"""Fee policy history, audits of paid fees and benchmarks against other nodes' rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.amounts import ratio, routing_fee, sum_or_zero, to_decimal
from hopledger.functions.times import hours_interval, micros_between
from hopledger.operators.asof import as_of_join
from hopledger.operators.changes import collapse_runs
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.ordered import OrderedRows
from hopledger.operators.percentiles import exact_percentiles
from hopledger.operators.picks import HISTORY_ORDER, get_latest_per_key, max_ts_subquery
from hopledger.operators.selection import filter_by_ids, with_membership
from hopledger.plans.nodes import get_own_nodes
from hopledger.schemas import POLICY_KEY, POLICY_SETTING_COLUMNS, POLICY_SETTINGS
from hopledger.session import cut_lineage
from hopledger.sources.messages import explode_directed_policies
from hopledger.sources.table import Table

FEE_RATE_COLUMN = "fee_rate_mill_msat"


def get_latest_policies(routing_policy: DataFrame) -> DataFrame:
    """Return the latest policy for each channel and announcing node."""
    columns = (*POLICY_KEY, "ts", "chan_point", "outbound", *POLICY_SETTINGS)
    return get_latest_per_key(
        routing_policy.select(*columns, "seq"), POLICY_KEY
    ).select(*columns)


def get_edge_policies(edge_snapshot: DataFrame, node_snapshot: DataFrame) -> DataFrame:
    """Return one row per announced edge policy, flagged ``outbound`` if one of our nodes announced it."""
    directed = explode_directed_policies(edge_snapshot).select(
        *POLICY_KEY, "to_pub_key", "capacity", *POLICY_SETTINGS
    )
    return with_membership(
        directed, "announcing_pub_key", get_own_nodes(node_snapshot), "outbound"
    )


def build_policy_periods(routing_policy: DataFrame) -> DataFrame:
    """Convert the policy history to validity periods (SCD Type 2), merging consecutive unchanged rows."""
    return collapse_runs(routing_policy, POLICY_KEY, POLICY_SETTINGS).select(
        *POLICY_KEY,
        F.col("run_no").cast("int").alias("period_no"),
        "valid_from",
        "valid_to",
        "source_rows",
        *POLICY_SETTINGS,
    )


def policy_periods_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of ``build_policy_periods``. Refresh it with ``replace``."""
    schema = f"""
        chan_id bigint, announcing_pub_key string, period_no int, valid_from timestamp_ntz,
        valid_to timestamp_ntz, source_rows bigint, {POLICY_SETTING_COLUMNS}"""
    return Table(spark, path, schema, time_column="valid_from")


def compute_fee_ranges(routing_policy: DataFrame) -> DataFrame:
    """Compute each channel's current outbound and inbound fee rates, and the min, max and mean outbound rate.

    Rates are in parts per million (ppm). The mean weights each rate by how long it was in effect, with the
    last rate ending at the latest policy timestamp in the table.
    """
    rates = routing_policy.select(
        "chan_id", "outbound", *HISTORY_ORDER, FEE_RATE_COLUMN
    )
    periods = (
        OrderedRows.of(rates, ["chan_id", "outbound"], HISTORY_ORDER)
        .following(until="ts")
        .rows
    )
    is_outbound = F.col("outbound")

    def get_latest_rate(condition: Column) -> Column:
        return F.max_by(FEE_RATE_COLUMN, F.when(condition, F.struct(*HISTORY_ORDER)))

    return (
        periods.withColumn(
            "weight",
            micros_between("ts", F.coalesce("until", max_ts_subquery(routing_policy))),
        )
        .groupBy("chan_id")
        .agg(
            get_latest_rate(is_outbound).alias("out_ppm"),
            get_latest_rate(~is_outbound).alias("in_ppm"),
            F.min(F.when(is_outbound, F.col(FEE_RATE_COLUMN))).alias("min_out_ppm"),
            F.max(F.when(is_outbound, F.col(FEE_RATE_COLUMN))).alias("max_out_ppm"),
            ratio(
                sum_or_zero(to_decimal(FEE_RATE_COLUMN) * F.col("weight"), is_outbound),
                sum_or_zero("weight", is_outbound),
            ).alias("mean_out_ppm"),
        )
    )


def _select_outgoing(forwards: DataFrame) -> DataFrame:
    chan_id = F.col("outgoing_channel_id").alias("chan_id")
    return forwards.select(chan_id, "ts", "time_ns", "outgoing_amount_msat", "fee_msat")


def audit_fees(forwards: DataFrame, routing_policy: DataFrame) -> DataFrame:
    """Check each forward's fee against our policy on its outgoing channel as of the forward's timestamp.

    ``verdict`` is ``exact``, ``over`` or ``under`` relative to the expected fee, or ``no_policy`` if no
    policy existed yet. A disabled policy still determines the expected fee.
    """
    policy = F.struct(
        F.col("ts").alias("policy_ts"), "disabled", "fee_base_msat", FEE_RATE_COLUMN
    )
    outbound_policies = routing_policy.where("outbound").select(
        "chan_id", *HISTORY_ORDER, policy.alias("policy")
    )
    fee = F.col("fee_msat")
    expected = F.col("expected_fee_msat")
    verdict = (
        F.when(fee == expected, "exact")
        .when(fee > expected, "over")
        .when(fee < expected, "under")
    )
    return (
        as_of_join(
            _select_outgoing(forwards),
            outbound_policies,
            ["chan_id"],
            "policy",
            tiebreak=["seq", "time_ns"],
        )
        .select("*", "policy.*")
        .withColumn("expected_fee_msat", routing_fee("outgoing_amount_msat"))
        .withColumn("verdict", verdict.otherwise("no_policy"))
        .select(
            "time_ns",
            "chan_id",
            "fee_msat",
            "policy_ts",
            "disabled",
            "expected_fee_msat",
            "verdict",
        )
    )


def detect_rate_changes(routing_policy: DataFrame) -> DataFrame:
    """Return the outbound policy rows whose fee rate differs from the previous row's."""
    outbound_rates = routing_policy.where("outbound").select(
        *POLICY_KEY, *HISTORY_ORDER, F.col(FEE_RATE_COLUMN).alias("new_ppm")
    )
    with_previous = (
        OrderedRows.of(outbound_rates, POLICY_KEY, HISTORY_ORDER)
        .previous(old_ppm="new_ppm")
        .rows
    )
    return with_previous.where(F.col("old_ppm") != F.col("new_ppm")).select(
        "seq", "chan_id", "ts", "old_ppm", "new_ppm"
    )


def compute_fee_change_impact(
    routing_policy: DataFrame, forwards: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Compute outgoing traffic and revenue in the windows before and after each outbound rate change.

    Windows can overlap, so this avoids a range join with the forwards. Instead, it samples each channel's
    running totals at the three boundaries of each window pair and takes the differences.
    """
    changes = cut_lineage(detect_rate_changes(routing_policy))
    offset = F.col("offset")
    boundaries = changes.select(
        "chan_id",
        "seq",
        F.struct(*changes.columns).alias("change"),
        F.explode(F.lit([-1, 0, 1])).alias("offset"),
    ).withColumn("ts", F.col("change.ts") + hours_interval(window_hours) * offset)
    traffic = filter_by_ids(
        _select_outgoing(forwards), "chan_id", changes.select("chan_id")
    )
    timeline = boundaries.unionByName(traffic, allowMissingColumns=True)
    # Boundary rows have a null time_ns, so they sort before forwards with the same timestamp.
    running_totals = OrderedRows.of(
        timeline, ["chan_id"], ["ts", "time_ns", "seq"]
    ).running_sum(
        count=F.col("time_ns").isNotNull().cast("long"),
        amount=to_decimal("outgoing_amount_msat"),
        fee="fee_msat",
    )

    def aggregate_window(label: str, start_offset: int) -> list[Column]:
        def compute_delta(measure: str) -> Column:
            return (
                sum_or_zero(measure, offset == start_offset + 1)
                - sum_or_zero(measure, offset == start_offset)
            ).cast("long")

        return [
            compute_delta("count").alias(f"count_{label}"),
            compute_delta("amount").alias(f"amount_{label}_msat"),
            compute_delta("fee").alias(f"fee_{label}_msat"),
        ]

    impact = (
        running_totals.rows.where(offset.isNotNull())
        .groupBy("change")
        .agg(*aggregate_window("before", -1), *aggregate_window("after", 0))
    )
    return impact.select("change.*", *impact.columns[1:])


def benchmark_fees(edge_snapshot: DataFrame, node_snapshot: DataFrame) -> DataFrame:
    """Compare our lowest fee rate to each peer with other nodes' rates to the same peer.

    The median competitor rate is weighted by channel capacity.
    """
    enabled_policies = (
        get_edge_policies(edge_snapshot, node_snapshot)
        .where(~F.col("disabled"))
        .select(
            F.col("to_pub_key").alias("pub_key"),
            "outbound",
            "capacity",
            FEE_RATE_COLUMN,
        )
    )
    our_rates = (
        enabled_policies.where("outbound")
        .groupBy("pub_key")
        .agg(F.min(FEE_RATE_COLUMN).alias("our_ppm"))
        .join(get_own_nodes(node_snapshot), "pub_key", "left_anti")
    )
    competitor_rates = cut_lineage(
        enabled_policies.where("NOT outbound").join(
            allow_skew_join(our_rates), "pub_key"
        )
    )
    competitor_stats = competitor_rates.groupBy("pub_key").agg(
        F.count("*").alias("rival_offers"),
        F.count_if(F.col(FEE_RATE_COLUMN) < F.col("our_ppm")).alias("cheaper_offers"),
        F.min(FEE_RATE_COLUMN).alias("min_rival_ppm"),
    )
    medians = exact_percentiles(
        competitor_rates,
        ["pub_key"],
        FEE_RATE_COLUMN,
        "capacity",
        {"median_rival_ppm": 50},
    )
    benchmark = our_rates.join(competitor_stats, "pub_key", "left").join(
        medians, "pub_key", "left"
    )
    return benchmark.fillna(0, ["rival_offers", "cheaper_offers"])
