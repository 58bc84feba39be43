"""Tests for column expressions on hand-picked values. The transaction IDs are synthetic."""

from __future__ import annotations

import base64
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hopledger.functions import amounts, channel_keys, columns, times

TXID = bytes(range(224, 256))
TXID_BASE64 = base64.b64encode(TXID).decode()
TXID_HEX = TXID[::-1].hex()


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("nanos", "micros"),
    [(0, 0), (499, 0), (500, 1), (1_499, 1), (2**63 - 1, 2**63 // 1000 + 1)],
)
def test_nanoseconds_round_half_up_to_microseconds(value_of, nanos, micros):
    assert value_of(times.from_nanos(F.lit(nanos))) == datetime(1970, 1, 1) + timedelta(
        microseconds=micros
    )


def test_time_arithmetic_ignores_session_timezone_dst(value_of):
    before_gap = times.instant(datetime(2024, 3, 10, 1, 30))
    in_gap = times.instant(datetime(2024, 3, 10, 2, 30, 0, 1))
    assert value_of(times.micros_between(before_gap, in_gap)) == 3_600_000_001
    assert value_of(times.truncate_to_hour(in_gap)) == datetime(2024, 3, 10, 2)
    assert (
        value_of(
            times.whole_days_between(before_gap, before_gap + times.hours_interval(24))
        )
        == 1
    )


def test_timezone_aware_datetime_is_converted_to_utc(value_of):
    berlin_time = datetime(2024, 7, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert value_of(times.instant(berlin_time)) == datetime(2024, 7, 1)


def test_channel_point_and_txid_bytes_round_trip(value_of):
    assert (
        value_of(channel_keys.channel_point_from_txid(F.lit(TXID_BASE64), F.lit(3)))
        == f"{TXID_HEX}:3"
    )
    assert (
        value_of(channel_keys.channel_point_from_txid(F.lit(TXID_BASE64), F.lit(None)))
        == f"{TXID_HEX}:0"
    )
    assert (
        value_of(channel_keys.funding_txid_bytes(F.lit(f"{TXID_HEX.upper()}:3")))
        == TXID_BASE64
    )
    assert (
        value_of(channel_keys.normalize_channel_point(F.lit(f"{TXID_HEX.upper()}:003")))
        == f"{TXID_HEX}:3"
    )


@pytest.mark.parametrize(
    "txid", ["", TXID_BASE64[:-1], f"{TXID_BASE64}\n", f"?{TXID_BASE64[1:]}", "AAAA"]
)
def test_channel_point_is_null_for_malformed_txid(value_of, txid):
    assert value_of(channel_keys.channel_point_from_txid(F.lit(txid), F.lit(0))) is None


@pytest.mark.parametrize(
    "ending",
    ["", ":", ":-1", ":1 ", ":1\n", ":1:1", ":4294967296", ":" + "9" * 30, "0:1"],
)
def test_is_channel_point_rejects_malformed_values(value_of, ending):
    assert value_of(channel_keys.is_channel_point(F.lit(TXID_HEX + ending))) is False


def test_channel_id_decodes_to_block_height_tx_index_and_output_index(value_of):
    chan_id = F.lit((700_123 << 40) + (0xABCDEF << 16) + 0xFFFF)
    assert tuple(value_of(F.struct(*channel_keys.decode_channel_id(chan_id)))) == (
        700_123,
        0xABCDEF,
        0xFFFF,
    )


def test_array_subtract_returns_set_difference(value_of):
    def subtract(left, right):
        return value_of(
            columns.array_subtract(
                *(F.lit(values).cast("array<int>") for values in (left, right))
            )
        )

    assert subtract([3, 1, 1, 2, None, 3], [2, None]) == [1, 3]
    assert subtract([3, None], []) == [None, 3]
    assert subtract([1], None) is None


def test_msat_totals_stay_exact_beyond_64_bits(spark):
    large_amounts_df = spark.range(3).select(F.lit(2**63 - 1).alias("msat"))
    assert (
        large_amounts_df.agg(amounts.to_sat(amounts.sum_msat("msat"))).first()[0]
        == 3 * (2**63 - 1) // 1000
    )


def test_routing_fee_is_exact_at_max_rate(spark):
    policy_df = spark.range(1).select(
        F.lit(7).alias("fee_base_msat"), F.lit(2**32 - 1).alias("fee_rate_mill_msat")
    )
    assert (
        policy_df.select(amounts.routing_fee(F.lit(10**12 + 1))).first()[0]
        == 7 + (10**12 + 1) * (2**32 - 1) // 10**6
    )
