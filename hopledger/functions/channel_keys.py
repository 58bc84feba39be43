"""Parse and convert the two channel identifiers: the numeric channel id and the channel point.

A channel point has the format ``<funding transaction id in hex>:<output index>``. Feeds encode the same
transaction id as base64, in reverse byte order. Malformed input yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopledger.functions.columns import ColumnOrName, as_column, fill_null

_BASE64_OF_32_BYTES = r"\A[A-Za-z0-9+/]{43}=\z"
_CHANNEL_POINT = r"\A[0-9a-fA-F]{64}:[0-9]+\z"
_OUTPUT_INDEX_LIMIT = 2**32


def _reverse_bytes(data: Column) -> Column:
    # reverse() operates on strings, so round-trip through Latin-1, which maps each byte to one character.
    return F.encode(F.reverse(F.decode(data, "ISO-8859-1")), "ISO-8859-1")


def is_txid(txid_bytes: ColumnOrName) -> Column:
    """Check that a feed's transaction id is non-null and encodes exactly 32 bytes as padded standard base64."""
    return fill_null(as_column(txid_bytes).rlike(_BASE64_OF_32_BYTES), False)


def channel_point_from_txid(txid_bytes: ColumnOrName, index: ColumnOrName) -> Column:
    """Build a channel point from a feed's base64 transaction id and output index. A null index defaults to 0."""
    txid_hex = F.lower(F.hex(_reverse_bytes(F.unbase64(txid_bytes))))
    return F.when(is_txid(txid_bytes), F.concat_ws(":", txid_hex, fill_null(index, 0)))


def funding_tx_hash(chan_point: ColumnOrName) -> Column:
    """Return the substring before the first colon of a channel point, without validating it."""
    return F.substring_index(chan_point, ":", 1)


def output_index(chan_point: ColumnOrName) -> Column:
    """Extract the output index from a channel point."""
    index = F.substring_index(chan_point, ":", -1).try_cast("long")
    return F.when(
        as_column(chan_point).rlike(_CHANNEL_POINT) & (index < _OUTPUT_INDEX_LIMIT),
        index,
    )


def is_channel_point(chan_point: ColumnOrName) -> Column:
    """Check that a string is exactly 64 hex digits (case-insensitive), a colon and an index below 2^32."""
    return output_index(chan_point).isNotNull()


def funding_txid_bytes(chan_point: ColumnOrName) -> Column:
    """Return a channel point's funding transaction id in the base64 format used by the feeds."""
    return F.when(
        is_channel_point(chan_point),
        F.base64(_reverse_bytes(F.unhex(funding_tx_hash(chan_point)))),
    )


def normalize_channel_point(chan_point: ColumnOrName) -> Column:
    """Lowercase a channel point and strip leading zeros from its index."""
    return F.concat(
        F.lower(funding_tx_hash(chan_point)),
        F.lit(":"),
        output_index(chan_point).cast("string"),
    )


def decode_channel_id(chan_id: ColumnOrName) -> list[Column]:
    """Unpack a channel id into its block height (24 bits), transaction index (24) and output index (16)."""
    return [
        F.shiftrightunsigned(chan_id, 40).cast("int").alias("block_height"),
        F.shiftrightunsigned(chan_id, 16)
        .bitwiseAND(0xFFFFFF)
        .cast("int")
        .alias("tx_index"),
        as_column(chan_id).bitwiseAND(0xFFFF).cast("int").alias("id_output"),
    ]
