-- The relevant policy updates that differ from the one before, or else from the stored history.
WITH own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), stored_policies AS (
    SELECT chan_id, announcing_pub_key, ts, seq,
           struct_pack(disabled, time_lock_delta, min_htlc, max_htlc_msat, fee_base_msat, fee_rate_mill_msat) AS six
    FROM routing_policy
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
    SELECT chan_point, ts, false AS is_live, seq, event_type FROM channel_event WHERE event_type IN (0, 1)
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
    LEFT JOIN (SELECT chan_id, announcing_pub_key, last(six ORDER BY ts, seq) AS known
               FROM stored_policies GROUP BY ALL)
        USING (chan_id, announcing_pub_key)
    QUALIFY six IS DISTINCT FROM
        coalesce(lag(six) OVER (PARTITION BY chan_id, announcing_pub_key ORDER BY ts, seq, pos), known)
)
SELECT seq, pos, ts, chan_id, announcing_pub_key, chan_point, announcing_pub_key IN (FROM own) AS outbound, unnest(six)
FROM changed_policies
