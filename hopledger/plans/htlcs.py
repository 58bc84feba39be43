"""Payment attempt (HTLC) metrics: outcomes, hold times and fees lost to failures.

The HTLC feed is best effort. Events may be missing, duplicated, late or conflicting, so an
attempt's state is always derived by aggregating its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import ratio, sum_or_zero, int_div
from hopledger.functions.columns import fill_null, with_defaults
from hopledger.functions.times import NANOS_PER_SECOND, truncate_nanos_to_hour
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.ordered import OrderedRows
from hopledger.operators.percentiles import exact_percentiles
from hopledger.operators.picks import get_earliest_per_key
from hopledger.schemas import ATTEMPT_KEY, FORWARD
from hopledger.session import cut_lineage
from hopledger.sources import messages

# Terminal event kinds, in order of precedence when timestamps tie.
RESULT_KINDS = ("settle", "forward_fail", "link_fail")
FAILURE_KINDS = ("forward_fail", "link_fail")


def filter_forwarding_events(htlc_feed: DataFrame) -> DataFrame:
    """Return forwarding events, excluding the node's own payments."""
    return htlc_feed.where(F.col("event_type") == FORWARD)


def min_event_timestamp(*kinds: str) -> Column:
    """Return an aggregate expression for the earliest ``timestamp_ns`` among events of the given kinds."""
    return F.min(F.when(F.col("kind").isin(*kinds), F.col("timestamp_ns")))


def compute_attempt_outcomes(htlc_feed: DataFrame) -> DataFrame:
    """Return one row per forwarding attempt with its earliest result, amount and hold time.

    An attempt without a result is ``unresolved``. ``hold_ns`` is null if the offer or result is missing, or if
    the result precedes the offer.
    """
    attempts = (
        filter_forwarding_events(htlc_feed)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            min_event_timestamp("offer").alias("offered_ns"),
            *(min_event_timestamp(kind).alias(kind) for kind in RESULT_KINDS),
            fill_null(F.max("outgoing_amt_msat"), 0).alias("amount_msat"),
        )
    )
    offered_ns = F.col("offered_ns")
    resolved_ns = F.least(*RESULT_KINDS)
    outcome = F.coalesce(
        *(F.when(F.col(kind) == resolved_ns, kind) for kind in RESULT_KINDS),
        F.lit("unresolved"),
    )
    return attempts.select(
        *ATTEMPT_KEY,
        outcome.alias("outcome"),
        offered_ns,
        resolved_ns.alias("resolved_ns"),
        F.when(resolved_ns >= offered_ns, resolved_ns - offered_ns).alias("hold_ns"),
        "amount_msat",
    )


def compute_channel_quality(htlc_feed: DataFrame) -> DataFrame:
    """Compute the success rate and exact median and p95 hold times for each outgoing channel."""
    attempts = cut_lineage(
        compute_attempt_outcomes(htlc_feed).select(
            F.col("outgoing_channel_id").alias("chan_id"), "outcome", "hold_ns"
        )
    )
    outcome_by_column = {
        "settled": "settle",
        "forward_failed": "forward_fail",
        "link_failed": "link_fail",
        "unresolved": "unresolved",
    }
    counts = attempts.groupBy("chan_id").agg(
        F.count("*").alias("attempts"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        ),
    )
    hold_times = exact_percentiles(
        attempts,
        ["chan_id"],
        "hold_ns",
        F.lit(1),
        {"median_hold_ns": 50, "p95_hold_ns": 95},
    )
    success_rate = ratio("settled", F.col("attempts") - F.col("unresolved"))
    return counts.withColumn("success_rate", success_rate).join(
        hold_times, "chan_id", "left"
    )


def compute_missed_fees(htlc_feed: DataFrame) -> DataFrame:
    """Compute fees lost to link failures (attempts our node rejected) per outgoing channel and reason.

    Failures with the same channels, reason and amount within one clock hour are treated as retries of a
    single payment, so the fee is counted only once.
    """
    link_failures = filter_forwarding_events(htlc_feed).where(
        F.col("kind") == "link_fail"
    )
    detail_cols = (
        "incoming_amt_msat",
        "outgoing_amt_msat",
        "failure_detail",
        "preimage",
    )
    offered_fee = F.greatest(
        F.col("incoming_amt_msat") - F.col("outgoing_amt_msat"), F.lit(0)
    )
    payments = (
        with_defaults(link_failures, *detail_cols)
        .distinct()
        .groupBy(
            F.col("outgoing_channel_id").alias("chan_id"),
            F.when(F.col("failure_detail") == "", "UNKNOWN")
            .otherwise(F.col("failure_detail"))
            .alias("reason"),
            "incoming_channel_id",
            "outgoing_amt_msat",
            truncate_nanos_to_hour("timestamp_ns"),
        )
        .agg(F.count("*").alias("tries"), F.max(offered_fee).alias("fee_msat"))
    )
    return payments.groupBy("chan_id", "reason").agg(
        F.sum("tries").alias("failures"),
        F.count("*").alias("payments"),
        F.sum("outgoing_amt_msat").alias("missed_amount_msat"),
        F.sum("fee_msat").alias("missed_fee_msat"),
    )


def detect_feed_gaps(
    forward_feed: DataFrame, htlc_feed: DataFrame, tolerance_ns: int = NANOS_PER_SECOND
) -> DataFrame:
    """Count completed forwards per hour that match a settle event on the same channels within the tolerance.

    Timestamps are grouped into buckets of width ``tolerance_ns``. A settle covers its own bucket, the
    start of the next and the end of the previous one. Each bucket's coverage therefore reduces to two
    timestamps, so a forward joins to at most one row regardless of how many settles are nearby.
    """
    route_keys = ("incoming_channel_id", "outgoing_channel_id")
    settled_ns = F.col("timestamp_ns")
    bucket_offset = F.col("step")
    settle_coverage = (
        filter_forwarding_events(htlc_feed)
        .where(F.col("kind") == "settle")
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            *route_keys,
            (int_div(settled_ns, tolerance_ns) + bucket_offset).alias("cell"),
        )
        .agg(
            F.max(F.when(bucket_offset >= 0, settled_ns + tolerance_ns)).alias(
                "seen_until"
            ),
            F.min(F.when(bucket_offset < 0, settled_ns - tolerance_ns)).alias(
                "seen_from"
            ),
        )
    )
    forwards = messages.forwards(forward_feed).select(
        "time_ns", "feed_seq", "fee_msat", *route_keys
    )
    is_matched = fill_null(
        (F.col("time_ns") <= F.col("seen_until"))
        | (F.col("time_ns") >= F.col("seen_from")),
        False,
    )
    return (
        get_earliest_per_key(forwards, ["time_ns"], ["feed_seq"])
        .withColumn("cell", int_div("time_ns", tolerance_ns))
        .join(allow_skew_join(settle_coverage), [*route_keys, "cell"], "left")
        .groupBy(truncate_nanos_to_hour("time_ns").alias("hour_start"))
        .agg(
            F.count("*").alias("forward_count"),
            F.count_if(is_matched).alias("seen_count"),
            sum_or_zero("fee_msat", ~is_matched).alias("unseen_fee_msat"),
        )
        .withColumn("coverage", ratio("seen_count", "forward_count"))
    )


def compute_peak_in_flight(htlc_feed: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent attempts and the peak locked amount per outgoing channel.

    Each attempt contributes a positive delta when offered and a negative delta when resolved; the peaks are
    the maxima of the running sums. Attempts missing either event are excluded. ``peak_at_ns`` is when the
    count first reached its peak.
    """

    def build_delta_struct(time_col: str, sign: int) -> Column:
        return F.struct(F.col(time_col).alias("at_ns"), F.lit(sign).alias("sign"))

    deltas = (
        compute_attempt_outcomes(htlc_feed)
        .where(F.col("hold_ns") > 0)
        .select(
            "*",
            F.inline(
                F.array(
                    build_delta_struct("offered_ns", 1),
                    build_delta_struct("resolved_ns", -1),
                )
            ),
        )
        .groupBy(F.col("outgoing_channel_id").alias("chan_id"), "at_ns")
        .agg(
            F.count_if(F.col("sign") > 0).alias("started"),
            F.sum("sign").alias("count_step"),
            F.sum(F.col("sign") * F.col("amount_msat")).alias("msat_step"),
        )
    )
    timeline = OrderedRows.checkpointed(deltas, ["chan_id"], ["at_ns"])
    running_totals = timeline.running_sum(in_flight="count_step", locked="msat_step")
    return running_totals.rows.groupBy("chan_id").agg(
        F.sum("started").alias("attempts"),
        F.max("in_flight").alias("peak_count"),
        F.min_by("at_ns", F.struct(-F.col("in_flight"), "at_ns")).alias("peak_at_ns"),
        F.max("locked").alias("peak_msat"),
    )
