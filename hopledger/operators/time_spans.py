"""Summarize a batch's timestamps as a few time ranges for pruning scans of large tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.times import to_utc_date

MAX_SPANS = 16

Span = tuple[datetime, datetime]


def compute_time_spans(
    df: DataFrame, ts_col: str, margin: timedelta = timedelta()
) -> list[Span]:
    """Return at most ``MAX_SPANS`` ranges covering every timestamp in ``df``, padded by ``margin``.

    The largest gaps are excluded, so a row that arrives weeks late does not force a scan of those weeks.
    """
    ts = F.col(ts_col).cast("timestamp_ntz")
    # Collects only one row per calendar day, regardless of input size.
    days = sorted(
        df.groupBy(to_utc_date(ts).alias("day"))
        .agg(F.min(ts), F.max(ts))
        .drop("day")
        .collect()
    )
    if not days:
        return []
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(days)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            days[0][0],
            *(bound for gap in gaps[: MAX_SPANS - 1] for bound in gap),
            days[-1][1],
        ]
    )
    return [
        (start - margin, end + margin) for start, end in zip(bounds[::2], bounds[1::2])
    ]


def in_spans(ts_col: str, spans: list[Span]) -> Column:
    """Build a predicate, eligible for Parquet pushdown, that checks whether ``ts_col`` is in any of ``spans``."""
    predicates = (
        f"`{ts_col}` BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        for start, end in spans
    )
    return F.expr(" OR ".join(predicates) or "false")
