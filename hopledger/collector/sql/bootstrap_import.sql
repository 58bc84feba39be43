-- The rows of all three imports, where the node import also sees the peers of the new channel events.
WITH new_events AS (
    SELECT taken_at AS ts, is_closed::SMALLINT AS event_type, chan_id, channel_point AS chan_point,
           remote_pubkey AS pub_key
    FROM channel_snapshot s
    WHERE NOT EXISTS (FROM channel_event e WHERE e.chan_point = s.channel_point AND e.event_type = is_closed::SMALLINT)
), stored_nodes AS (
    SELECT pub_key, ts, seq,
           {'alias': coalesce(alias, ''), 'color': coalesce(color, ''),
            'addresses': coalesce([[coalesce(a.network, ''), coalesce(a.addr, '')] FOR a IN node_addresses], []),
            'features': coalesce(list_sort(list_distinct([
                {'bit': coalesce(f.feature_bit, 0), 'name': coalesce(f.feature_name, ''),
                 'required': coalesce(f.is_required, false), 'known': coalesce(f.is_known, false)}
                FOR f IN features])), [])} AS said
    FROM node_event
), new_nodes AS (
    FROM (SELECT pub_key, taken_at AS ts,
           {'alias': coalesce(alias, ''), 'color': coalesce(color, ''),
            'addresses': coalesce([[coalesce(a.network, ''), coalesce(a.addr, '')] FOR a IN addresses], []),
            'features': coalesce(list_sort(list_distinct([
                {'bit': coalesce(f.feature_bit, 0), 'name': coalesce(f.feature_name, ''),
                 'required': coalesce(f.is_required, false), 'known': coalesce(f.is_known, false)}
                FOR f IN features])), [])} AS said
          FROM node_snapshot) s
    WHERE pub_key <> '' AND pub_key IN (SELECT pub_key FROM channel_event UNION SELECT pub_key FROM new_events)
      AND said IS DISTINCT FROM (SELECT last(n.said ORDER BY n.ts, n.seq) FROM stored_nodes n
                                 WHERE n.pub_key = s.pub_key AND n.ts <= s.ts)
), stored_policies AS (
    SELECT chan_id, announcing_pub_key, ts, seq,
           struct_pack(disabled, time_lock_delta, min_htlc, max_htlc_msat, fee_base_msat, fee_rate_mill_msat) AS six
    FROM routing_policy
), directed AS (
    SELECT channel_id, taken_at, chan_point, capacity, node1_pub AS node, node2_pub AS other, node1_policy AS p
    FROM edge_snapshot WHERE node1_policy IS NOT NULL
    UNION ALL
    SELECT channel_id, taken_at, chan_point, capacity, node2_pub, node1_pub, node2_policy
    FROM edge_snapshot WHERE node2_policy IS NOT NULL
), listed_policies AS (
    SELECT channel_id AS chan_id, node AS announcing_pub_key, taken_at AS ts,
           try_cast(split_part(chan_point, ':', 2) AS BIGINT) AS idx, lower(left(chan_point, 65)) || idx AS point,
           {'disabled': coalesce(p.disabled, false), 'time_lock_delta': coalesce(p.time_lock_delta, 0),
            'min_htlc': coalesce(p.min_htlc, 0), 'max_htlc_msat': coalesce(p.max_htlc_msat, 0),
            'fee_base_msat': coalesce(p.fee_base_msat, 0), 'fee_rate_mill_msat': coalesce(p.fee_rate_milli_msat, 0)}
               AS six
    FROM directed
    WHERE channel_id IN (SELECT chan_id FROM channel_snapshot WHERE NOT is_closed)
      AND regexp_full_match(chan_point, '[0-9a-fA-F]{64}:[0-9]+') AND idx < 4294967296
), new_policies AS (
    FROM listed_policies s
    WHERE six IS DISTINCT FROM (
        SELECT last(r.six ORDER BY r.ts, r.seq) FROM stored_policies r
        WHERE r.chan_id = s.chan_id AND r.announcing_pub_key = s.announcing_pub_key AND r.ts <= s.ts)
)
SELECT 'channel_event' AS table_name, ts, pub_key, chan_id, chan_point, event_type FROM new_events
UNION ALL SELECT 'node_event', ts, pub_key, NULL, NULL, NULL FROM new_nodes
UNION ALL SELECT 'routing_policy', ts, announcing_pub_key, chan_id, point, NULL FROM new_policies
