"""Exact arithmetic on monetary amounts. Tables store millisatoshis (msat); reports show satoshis (sat)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopledger.functions.columns import ColumnOrName, as_column, fill_null

MSAT_PER_SAT = 1_000
MILLION = 1_000_000


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division. Spark's ``/`` casts to double and loses precision above 2^53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def to_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal, for products and running sums that may exceed 2^63."""
    return as_column(value).cast("decimal(19,0)")


def _scale_down(value: ColumnOrName, power_of_ten: int) -> Column:
    # Multiplying by the exact reciprocal is much faster than decimal division.
    return (as_column(value) * F.lit(1 / Decimal(power_of_ten))).cast("long")


def sum_or_zero(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return fill_null(
        F.sum(value if condition is None else F.when(condition, as_column(value))), 0
    )


def sum_msat(msat: ColumnOrName) -> Column:
    """Sum msat amounts into an exact decimal that overflows only if the sum in sat would.

    Whole sats and remainders are summed as two longs, which is much faster than summing decimals.
    """
    total_sat = F.sum(int_div(msat, MSAT_PER_SAT))
    return to_decimal(total_sat) * MSAT_PER_SAT + F.sum(as_column(msat) % MSAT_PER_SAT)


def to_sat(msat: ColumnOrName) -> Column:
    """Convert msat to sat, truncating the remainder. Apply once after aggregation, never to individual rows."""
    return _scale_down(msat, MSAT_PER_SAT)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return fill_null(ratio(numerator, denominator), 0.0)


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or 0 if ``total`` is 0."""
    return safe_ratio(as_column(value) * 100.0, total)


def routing_fee(amount_msat: ColumnOrName) -> Column:
    """Compute the fee, in whole msat, for forwarding an amount under the current row's routing policy."""
    return F.col("fee_base_msat") + _scale_down(
        to_decimal(amount_msat) * F.col("fee_rate_mill_msat"), MILLION
    )
