-- The rows that each table starts with, gains from the imports and gains from the feeds.
WITH own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), new_events AS (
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
), all_events AS (
    -- Imported rows get a seq above every possible stored one.
    SELECT chan_point, pub_key, ts, seq::HUGEINT AS seq, event_type FROM channel_event
    UNION ALL SELECT chan_point, pub_key, ts, (1::HUGEINT << 64) + event_type, event_type FROM new_events
), all_nodes AS (
    FROM stored_nodes UNION ALL SELECT pub_key, ts, 1::HUGEINT << 64, said FROM new_nodes
), all_policies AS (
    FROM stored_policies UNION ALL SELECT chan_id, announcing_pub_key, ts, 1::HUGEINT << 64, six FROM new_policies
), heard_nodes AS (
    SELECT seq, pos, received_at AS ts, identity_key AS pub_key,
           {'alias': coalesce(alias, ''), 'color': coalesce(color, ''),
            'addresses': coalesce([[coalesce(a.network, ''), coalesce(a.addr, '')] FOR a IN node_addresses], []),
            'features': coalesce(list_sort(list_distinct([
                {'bit': coalesce(f.feature_bit, 0), 'name': coalesce(f.feature_name, ''),
                 'required': coalesce(f.is_required, false), 'known': coalesce(f.is_known, false)}
                FOR f IN features])), [])} AS said
    FROM (SELECT seq, received_at, (generate_subscripts(node_updates, 1) - 1)::INTEGER AS pos,
                 unnest(node_updates, max_depth := 2) FROM graph_feed) g
    WHERE identity_key <> ''
      AND (identity_key IN (FROM own UNION SELECT pub_key FROM all_events WHERE event_type IN (0, 1))
           OR EXISTS (FROM channel_feed c WHERE c.event_type = 0 AND c.open_channel.remote_pubkey = g.identity_key
                                            AND c.received_at <= g.received_at))
), changed_nodes AS (
    FROM heard_nodes
    LEFT JOIN (SELECT pub_key, last(said ORDER BY ts, seq) AS known FROM all_nodes GROUP BY pub_key) USING (pub_key)
    QUALIFY said IS DISTINCT FROM coalesce(lag(said) OVER (PARTITION BY pub_key ORDER BY ts, seq, pos), known)
), updates AS (
    SELECT seq, received_at AS ts, (generate_subscripts(channel_updates, 1) - 1)::INTEGER AS pos,
           unnest(channel_updates) AS u
    FROM graph_feed
), entries AS (
    SELECT seq, pos, ts, coalesce(u.chan_id, 0) AS chan_id, coalesce(u.advertising_node, '') AS announcing_pub_key,
           CASE WHEN regexp_full_match(txid, '[A-Za-z0-9+/]{43}=') THEN
               array_to_string(list_reverse(regexp_extract_all(lower(hex(from_base64(txid))), '..')), '')
               || ':' || coalesce(u.chan_point.output_index, 0) END AS chan_point,
           {'disabled': coalesce(p.disabled, false), 'time_lock_delta': coalesce(p.time_lock_delta, 0),
            'min_htlc': coalesce(p.min_htlc, 0), 'max_htlc_msat': coalesce(p.max_htlc_msat, 0),
            'fee_base_msat': coalesce(p.fee_base_msat, 0), 'fee_rate_mill_msat': coalesce(p.fee_rate_milli_msat, 0)}
               AS six
    FROM (SELECT *, u.routing_policy AS p, u.chan_point.funding_txid_bytes AS txid FROM updates)
    WHERE p IS NOT NULL
), switches AS (
    SELECT chan_point, ts, false AS is_live, seq, event_type FROM all_events WHERE event_type IN (0, 1)
    UNION ALL
    SELECT if(event_type = 0, open_channel.channel_point, closed_channel.channel_point), received_at, true, seq,
           event_type
    FROM channel_feed WHERE event_type IN (0, 1)
), heard_policies AS (
    FROM entries e
    WHERE (SELECT last(event_type ORDER BY s.ts, is_live, s.seq) FROM switches s
           WHERE s.chan_point = e.chan_point AND s.ts <= e.ts) = 0
), changed_policies AS (
    FROM heard_policies
    LEFT JOIN (SELECT chan_id, announcing_pub_key, last(six ORDER BY ts, seq) AS known FROM all_policies GROUP BY ALL)
        USING (chan_id, announcing_pub_key)
    QUALIFY six IS DISTINCT FROM
        coalesce(lag(six) OVER (PARTITION BY chan_id, announcing_pub_key ORDER BY ts, seq, pos), known)
), firsts AS (
    SELECT * REPLACE (coalesce(fee_msat, 0) AS fee_msat), make_timestamp((timestamp_ns + 500) // 1000) AS ts
    FROM forward_feed QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1
), lifecycle AS (
    SELECT received_at, event_type,
           CASE event_type WHEN 2 THEN active_channel.funding_txid_bytes
               WHEN 3 THEN inactive_channel.funding_txid_bytes WHEN 4 THEN pending_open_channel.txid
               WHEN 5 THEN fully_resolved_channel.funding_txid_bytes END AS txid
    FROM channel_feed
), written (table_name, origin, ts) AS (
    SELECT 'forwards', 'before', ts FROM forwards
    UNION ALL SELECT 'forwards', 'feed', ts FROM firsts WHERE timestamp_ns NOT IN (SELECT time_ns FROM forwards)
    UNION ALL SELECT 'channel_event', 'before', ts FROM channel_event
    UNION ALL SELECT 'channel_event', 'import', ts FROM new_events
    UNION ALL SELECT 'channel_event', 'feed', received_at FROM lifecycle
              WHERE event_type NOT BETWEEN 2 AND 5 OR regexp_full_match(txid, '[A-Za-z0-9+/]{43}=')
    UNION ALL SELECT 'node_event', 'before', ts FROM node_event
    UNION ALL SELECT 'node_event', 'import', ts FROM new_nodes
    UNION ALL SELECT 'node_event', 'feed', ts FROM changed_nodes
    UNION ALL SELECT 'routing_policy', 'before', ts FROM routing_policy
    UNION ALL SELECT 'routing_policy', 'import', ts FROM new_policies
    UNION ALL SELECT 'routing_policy', 'feed', ts FROM changed_policies
    UNION ALL SELECT 'htlc_event', 'feed', make_timestamp((timestamp_ns + 500) // 1000) FROM htlc_feed
    UNION ALL SELECT 'tx', 'feed', make_timestamp(time_stamp * 1000000) FROM tx_feed GROUP BY time_stamp, tx_hash
)
SELECT table_name, count(*) FILTER (origin = 'before') AS rows_before,
       count(*) FILTER (origin = 'import') AS rows_imported, count(*) FILTER (origin = 'feed') AS rows_ingested,
       count(origin) AS rows_after, min(ts) AS first_ts, max(ts) AS last_ts
FROM unnest(['forwards', 'channel_event', 'node_event', 'routing_policy', 'htlc_event', 'tx']) AS t (table_name)
LEFT JOIN written USING (table_name)
GROUP BY table_name
