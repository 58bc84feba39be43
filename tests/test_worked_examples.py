"""Test reports on synthetic data against hand-computed results, independently of the SQL definitions."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hopledger.models.jobs import channel_survival
from hopledger.plans import jobs
from hopledger.schemas import (
    ACTIVE,
    ATTEMPT_KEY,
    CLOSED,
    INACTIVE,
    OPEN,
    POLICY_SETTINGS,
)
from tests.compare import assert_same_rows
from tests.made_up import make_forward, to_epoch_nanos, write_tables

DAY_US = 86_400_000_000


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_channel_events(*rows):
    return [
        {
            "seq": seq,
            "chan_point": chan_point,
            "ts": day(offset),
            "event_type": event_type,
            "imported": False,
        }
        for seq, (chan_point, offset, event_type) in enumerate(rows)
    ]


def make_policies(*rows):
    defaults = dict.fromkeys(POLICY_SETTINGS, 0) | {
        "disabled": False,
        "fee_base_msat": 10,
        "outbound": True,
    }
    return [
        defaults
        | {
            "seq": seq,
            "ts": day(offset),
            "chan_id": 2,
            "announcing_pub_key": "us",
            "fee_rate_mill_msat": rate,
        }
        for seq, (offset, rate) in enumerate(rows)
    ]


def test_peer_capacity_deduplicates_channels_and_excludes_closed(run):
    def make_channel(chan_point, local, remote, is_closed=False):
        balances = {"capacity": 100, "local_balance": local, "remote_balance": remote}
        return {
            "channel_point": chan_point,
            "is_closed": is_closed,
            "remote_pubkey": "ann",
            **balances,
        }

    snapshot = [
        *[make_channel("a", 30, 60)] * 2,
        make_channel("b", None, 30),
        make_channel("c", 9, 9),
        make_channel("c", None, None, True),
    ]
    result_df = run(jobs.peer_capacity, channel_snapshot=snapshot, node_snapshot=[])
    assert_same_rows(result_df, [("ann", "", 2, 200, 30, 90, 120, 25.0, 75.0)])


def test_max_drawdown_is_measured_from_peak_to_later_trough(run):
    # Channel 1's cumulative net flow is 0, 50, -30, -28 and -30.
    forwards = [
        make_forward(1, 1, 2, 50, 0),
        make_forward(2, 2, 1, 80, 0),
        make_forward(3, 1, 1, 9, 2),
        make_forward(4, 2, 1, 2, 0),
    ]
    expected = [(1, 4, -30, -30, 50, 80, 2), (2, 3, 32, -50, 32, 50, 1)]
    assert_same_rows(run(jobs.channel_running_flow, forwards=forwards), expected)


def test_fee_audit_uses_policy_in_effect_at_forward_time(run):
    forwards = [
        make_forward(to_epoch_nanos(day(offset)), 1, 2, 19_999, fee)
        for offset, fee in ((0, 5), (1, 11), (2, 12), (3, 12))
    ]
    result_df = run(
        jobs.forward_fee_audit,
        forwards=forwards,
        routing_policy=make_policies((1, 100), (3, 0), (3, 1_000)),
    )
    expected = [
        (None, None, "no_policy"),
        (day(1), 11, "exact"),
        (day(1), 11, "over"),
        (day(3), 29, "under"),
    ]
    assert_same_rows(
        result_df.select("policy_ts", "expected_fee_msat", "verdict"), expected
    )


def test_reverting_to_earlier_settings_starts_new_policy_period(run):
    result_df = run(
        jobs.policy_periods,
        routing_policy=make_policies((0, 5), (1, 5), (2, 9), (2, 5)),
    )
    expected = [(1, day(0), day(2), 2), (2, day(2), day(2), 1), (3, day(2), None, 1)]
    assert_same_rows(
        result_df.select("period_no", "valid_from", "valid_to", "source_rows"), expected
    )


def test_uptime_ends_at_close_and_merges_consecutive_inactive_events(run):
    states = [
        (0, OPEN),
        (1, ACTIVE),
        (2, INACTIVE),
        (3, INACTIVE),
        (5, ACTIVE),
        (5, INACTIVE),
        (5, CLOSED),
    ]
    events = make_channel_events(*(("a", *state) for state in states), ("b", 9, OPEN))
    assert_same_rows(
        run(jobs.channel_uptime, channel_event=events),
        [("a", DAY_US, 3 * DAY_US, 2, 3 * DAY_US, 0.25)],
    )


def test_htlc_attempt_is_resolved_by_first_result(run):
    feed = [
        (1, 10, "offer"),
        (1, 30, "link_fail"),
        (1, 30, "settle"),
        (2, 8, "offer"),
        (2, 7, "forward_fail"),
    ]
    defaults = dict.fromkeys(ATTEMPT_KEY, 0) | {"event_type": 3}
    rows = [
        defaults | {"incoming_htlc_id": n, "timestamp_ns": t, "kind": kind}
        for n, t, kind in [*feed, (3, 5, "offer")]
    ]
    result_df = run(jobs.htlc_outcomes, htlc_feed=rows).select(
        "incoming_htlc_id", "outcome", "hold_ns", "amount_msat"
    )
    assert_same_rows(
        result_df,
        [
            (1, "settle", 20, 0),
            (2, "forward_fail", None, 0),
            (3, "unresolved", None, 0),
        ],
    )


def test_core_channels_are_cut_off_at_80_percent_cumulative_fee_share(run):
    forwards = [
        make_forward(chan_id, 9, chan_id, 1, fee)
        for chan_id, fee in ((3, 20), (2, 20), (1, 60))
    ]
    expected = [
        (1, 60, 1, 60, 0.6, True),
        (2, 20, 2, 80, 0.8, True),
        (3, 20, 3, 100, 1.0, False),
    ]
    assert_same_rows(run(jobs.revenue_concentration, forwards=forwards), expected)


def test_wallet_balance_uses_first_record_per_transaction_in_time_order(run):
    records = [
        ("fund", 20, -70),
        ("gift", 10, 50),
        ("fund", 40, -70),
        ("close", 30, 65),
    ]
    feed = [
        {"seq": seq, "tx_hash": tx, "time_stamp": t, "amount": sat}
        for seq, (tx, t, sat) in enumerate(records)
    ]
    snapshot = [{"channel_point": "fund:1", "closing_tx_hash": "close"}]
    result_df = run(
        jobs.wallet_running_balance, tx_feed=feed, channel_snapshot=snapshot
    )
    assert_same_rows(
        result_df.select("category", "balance_sat"),
        [("other", 50), ("funding", -20), ("closing", 45)],
    )


def test_survival_censors_open_channels_at_current_age(run):
    closed_channel_events = [
        ("a", 0, OPEN),
        ("a", 1, CLOSED),
        ("b", 0, OPEN),
        ("b", 3, CLOSED),
    ]
    events = make_channel_events(
        *closed_channel_events,
        ("c", 1, OPEN),
        ("d", 0, OPEN),
        ("never opened", 2, CLOSED),
    )
    expected = [(1, 4, 1, 0, 0.75), (2, 3, 0, 1, 0.75), (3, 2, 1, 1, 0.375)]
    assert_same_rows(run(channel_survival, channel_event=events), expected)
