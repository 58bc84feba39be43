"""Spark SQL views and functions that expose the source tables and forwarding totals.

After calling ``register``, a session can run queries such as::

    SELECT * FROM agg_forwards_by_pub_key(TIMESTAMP_NTZ '2024-06-01', NULL, NULL) ORDER BY fee_out DESC

Both table-valued functions take a start time, an end time and an array of IDs, where NULL means no filter.
They return the same rows as ``JoinedTotals.per_alias``.
"""

from __future__ import annotations

from hopledger.schemas import SCHEMAS
from hopledger.sources.data_folder import DataFolder

_ARRAY_SUBTRACT_TEMPLATE = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(minuend array<{element}>, subtrahend array<{element}>)
RETURNS array<{element}> RETURN sort_array(array_except(minuend, subtrahend))
"""

_TOTALS_TEMPLATE = """
CREATE OR REPLACE TEMPORARY FUNCTION agg_forwards_by_{key}(
    start_ts timestamp_ntz, end_ts timestamp_ntz, ids array<{key_type}>
) RETURNS TABLE RETURN
WITH side_totals AS (
    SELECT chan_id, is_out, sum(CAST(amount AS decimal(19, 0))) AS amount,
           sum(CAST(fee_msat AS decimal(19, 0))) AS fee, count(*) AS forward_count
    FROM forwards_by_period LATERAL VIEW stack(
        2, incoming_channel_id, false, incoming_amount_msat, outgoing_channel_id, true, outgoing_amount_msat
    ) AS chan_id, is_out, amount
    WHERE ts >= ifnull(start_ts, ts) AND ts <= ifnull(end_ts, ts)
      AND period >= ifnull(trunc(date(start_ts), 'week'), period) AND period <= ifnull(date(end_ts), period)
    GROUP BY chan_id, is_out
), multiplied AS (
    SELECT {group}, is_out, sort_array(collect_set(chan_id)) AS chan_ids,
           sum(amount * ifnull(events, 1)) DIV 1000 AS amount, sum(fee * ifnull(events, 1)) DIV 1000 AS fee,
           sum(forward_count * ifnull(events, 1)) AS forward_count
    FROM side_totals
    LEFT JOIN (SELECT chan_id, pub_key, count(*) AS events FROM channel_event GROUP BY chan_id, pub_key) USING (chan_id)
    WHERE ids IS NULL OR array_contains(ids, {key})
    GROUP BY {group}, is_out
), named AS (
    SELECT {key}, is_out, struct(pub_key, alias, chan_ids, amount, fee, forward_count) AS side
    FROM multiplied LEFT JOIN (SELECT pub_key, alias FROM node_event GROUP BY pub_key, alias) USING (pub_key)
), paired AS (
    -- A full join of the two sides would scan the forwards twice. As in a join, a null key pairs with nothing.
    SELECT {key}, collect_list(side) FILTER (WHERE NOT is_out) AS ins, collect_list(side) FILTER (WHERE is_out) AS outs
    FROM named GROUP BY {key}, {key} IS NULL AND is_out
)
SELECT {leading}, coalesce(i.alias, o.alias, '') AS alias,
       ifnull(i.amount, 0) AS amount_in, ifnull(i.fee, 0) AS fee_in, ifnull(i.forward_count, 0) AS count_in,
       ifnull(o.amount, 0) AS amount_out, ifnull(o.fee, 0) AS fee_out, ifnull(o.forward_count, 0) AS count_out
       {trailing}
FROM paired LATERAL VIEW OUTER explode(ins) AS i LATERAL VIEW OUTER explode(outs) AS o
"""

FUNCTIONS = (
    _TOTALS_TEMPLATE.format(
        key="chan_id",
        key_type="bigint",
        group="chan_id, pub_key",
        leading="chan_id",
        trailing=", coalesce(i.pub_key, o.pub_key) AS pub_key",
    ),
    _TOTALS_TEMPLATE.format(
        key="pub_key",
        key_type="string",
        group="pub_key",
        leading="pub_key, coalesce(i.chan_ids, o.chan_ids) AS chan_ids",
        trailing="",
    ),
    _ARRAY_SUBTRACT_TEMPLATE.format(name="array_subtract", element="string"),
    _ARRAY_SUBTRACT_TEMPLATE.format(name="array_subtract_ids", element="bigint"),
)


def register(source: DataFolder) -> None:
    """Register each table in the data folder as a temporary view of the same name, and create the SQL functions."""
    for name in SCHEMAS:
        if source.offers(name):
            source.read(name).createOrReplaceTempView(name)
    source.read_with_periods("forwards").createOrReplaceTempView("forwards_by_period")
    for statement in FUNCTIONS:
        source.spark.sql(statement)
