-- The records checked and the violations found by each rule.
WITH f AS (
    SELECT timestamp_ns, coalesce(fee_msat, 0) <> amt_in_msat - amt_out_msat AS wrong_fee,
           [chan_id_in, chan_id_out, amt_in_msat, amt_out_msat, coalesce(fee_msat, 0)] AS fields,
           fields <> first(fields) OVER (PARTITION BY timestamp_ns ORDER BY seq) AS conflicts
    FROM forward_feed
), g AS (
    SELECT unnest(channel_updates) AS u FROM graph_feed
), t AS (
    SELECT time_stamp > min(time_stamp) OVER (PARTITION BY tx_hash) AS retimed FROM tx_feed
)
SELECT 'forward_replay' AS rule_name, count(*) AS checked, count(*) - count(DISTINCT timestamp_ns) AS violations FROM f
UNION ALL SELECT 'forward_conflict', count(*), count(*) FILTER (conflicts) FROM f
UNION ALL SELECT 'forward_fee', count(*), count(*) FILTER (wrong_fee) FROM f
UNION ALL SELECT 'channel_type', count(*), count(*) FILTER (event_type NOT BETWEEN 0 AND 5) FROM channel_feed
UNION ALL SELECT 'channel_member', count(*), count(*) FILTER (CASE event_type
    WHEN 0 THEN open_channel IS NULL WHEN 1 THEN closed_channel IS NULL WHEN 2 THEN active_channel IS NULL
    WHEN 3 THEN inactive_channel IS NULL WHEN 4 THEN pending_open_channel IS NULL
    WHEN 5 THEN fully_resolved_channel IS NULL END) FROM channel_feed
UNION ALL SELECT 'graph_txid', count(*),
    count(*) FILTER (NOT regexp_full_match(coalesce(u.chan_point.funding_txid_bytes, ''), '[A-Za-z0-9+/]{43}=')) FROM g
UNION ALL SELECT 'graph_policy', count(*), count(*) FILTER (u.routing_policy IS NULL) FROM g
UNION ALL SELECT 'tx_retimed', count(*), count(*) FILTER (retimed) FROM t
