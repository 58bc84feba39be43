"""Schemas and event type codes for the stored tables, snapshots and feeds."""

# Channel event types.
OPEN, CLOSED, ACTIVE, INACTIVE, PENDING_OPEN, FULLY_RESOLVED = range(6)

# HTLC event types; 0 is unknown.
SEND, RECEIVE, FORWARD = 1, 2, 3

# The columns that define a fee policy. A change to any of them counts as a policy change.
POLICY_SETTINGS = (
    "disabled",
    "time_lock_delta",
    "min_htlc",
    "max_htlc_msat",
    "fee_base_msat",
    "fee_rate_mill_msat",
)
POLICY_KEY = ("chan_id", "announcing_pub_key")

# Composite key that identifies a payment attempt.
ATTEMPT_KEY = (
    "incoming_channel_id",
    "incoming_htlc_id",
    "outgoing_channel_id",
    "outgoing_htlc_id",
)

ADDRESSES_TYPE = "array<struct<network: string, addr: string>>"
FEATURES_TYPE = "array<struct<feature_bit: int, feature_name: string, is_required: boolean, is_known: boolean>>"
CHANNEL_POINT_TYPE = "struct<funding_txid_bytes: string, output_index: int>"
POLICY_TYPE = """struct<
    time_lock_delta: bigint, min_htlc: bigint, fee_base_msat: bigint, fee_rate_milli_msat: bigint,
    disabled: boolean, max_htlc_msat: bigint, last_update: bigint>"""
POLICY_SETTING_COLUMNS = """
    disabled boolean, time_lock_delta bigint, min_htlc bigint, max_htlc_msat bigint,
    fee_base_msat bigint, fee_rate_mill_msat bigint"""

STORED_SCHEMAS = {
    "forwards": """
        time_ns bigint, ts timestamp_ntz, incoming_channel_id bigint, outgoing_channel_id bigint,
        incoming_amount_msat bigint, outgoing_amount_msat bigint, fee_msat bigint""",
    "channel_event": """
        seq bigint, ts timestamp_ntz, event_type smallint, chan_id bigint, chan_point string,
        pub_key string, payload string, imported boolean""",
    "node_event": f"""
        seq bigint, ts timestamp_ntz, pub_key string, alias string, color string,
        node_addresses {ADDRESSES_TYPE}, features {FEATURES_TYPE}""",
    "routing_policy": f"""
        seq bigint, ts timestamp_ntz, chan_id bigint, announcing_pub_key string, chan_point string,
        outbound boolean, {POLICY_SETTING_COLUMNS}""",
    "htlc_event": """
        ts timestamp_ntz, event_type smallint, outgoing_channel_id bigint, incoming_channel_id bigint,
        payload string""",
    "tx": """
        ts timestamp_ntz, tx_hash string, amount bigint, num_confirmations bigint, block_hash string,
        block_height bigint, total_fees bigint, dest_addresses array<string>, raw_tx_hex string,
        tx_label string""",
}

SNAPSHOT_SCHEMAS = {
    "channel_snapshot": """
        channel_point string, is_closed boolean, taken_at timestamp_ntz, chan_id bigint,
        remote_pubkey string, capacity bigint, local_balance bigint, remote_balance bigint,
        initiator boolean, is_private boolean, closing_tx_hash string, close_height bigint,
        settled_balance bigint, close_type int, tags array<string>""",
    "node_snapshot": f"""
        pub_key string, is_own boolean, taken_at timestamp_ntz, last_update bigint, alias string,
        color string, addresses {ADDRESSES_TYPE}, features {FEATURES_TYPE}""",
    "edge_snapshot": f"""
        channel_id bigint, taken_at timestamp_ntz, chan_point string, node1_pub string, node2_pub string,
        capacity bigint, node1_policy {POLICY_TYPE}, node2_policy {POLICY_TYPE}""",
}

FEED_SCHEMAS = {
    "forward_feed": """
        seq bigint, timestamp_ns bigint, chan_id_in bigint, chan_id_out bigint, amt_in_msat bigint,
        amt_out_msat bigint, fee_msat bigint""",
    "htlc_feed": """
        timestamp_ns bigint, event_type smallint, kind string, incoming_channel_id bigint,
        incoming_htlc_id bigint, outgoing_channel_id bigint, outgoing_htlc_id bigint,
        incoming_amt_msat bigint, outgoing_amt_msat bigint, failure_detail string, preimage string""",
    "channel_feed": f"""
        seq bigint, received_at timestamp_ntz, event_type smallint,
        open_channel struct<
            chan_id: bigint, channel_point: string, remote_pubkey: string, capacity: bigint,
            local_balance: bigint, remote_balance: bigint, initiator: boolean, is_private: boolean>,
        closed_channel struct<
            chan_id: bigint, channel_point: string, remote_pubkey: string, capacity: bigint,
            closing_tx_hash: string, close_height: bigint, settled_balance: bigint, close_type: int>,
        active_channel {CHANNEL_POINT_TYPE},
        inactive_channel {CHANNEL_POINT_TYPE},
        pending_open_channel struct<txid: string, output_index: int>,
        fully_resolved_channel {CHANNEL_POINT_TYPE}""",
    "graph_feed": f"""
        seq bigint, received_at timestamp_ntz,
        node_updates array<struct<
            identity_key: string, alias: string, color: string,
            node_addresses: {ADDRESSES_TYPE}, features: {FEATURES_TYPE}>>,
        channel_updates array<struct<
            chan_id: bigint, chan_point: {CHANNEL_POINT_TYPE}, capacity: bigint, routing_policy: {POLICY_TYPE},
            advertising_node: string, connecting_node: string>>,
        closed_chans array<struct<
            chan_id: bigint, capacity: bigint, closed_height: bigint, chan_point: {CHANNEL_POINT_TYPE}>>""",
    "tx_feed": """
        seq bigint, is_live boolean, tx_hash string, time_stamp bigint, amount bigint, total_fees bigint,
        num_confirmations bigint, block_hash string, block_height bigint, dest_addresses array<string>,
        raw_tx_hex string, tx_label string""",
}

SCHEMAS = STORED_SCHEMAS | SNAPSHOT_SCHEMAS | FEED_SCHEMAS
