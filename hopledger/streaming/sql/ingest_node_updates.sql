-- The relevant announcements that differ from the one before, or else from the stored history.
WITH own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), stored_nodes AS (
    SELECT pub_key, ts, seq,
           {'alias': coalesce(alias, ''), 'color': coalesce(color, ''),
            'addresses': coalesce([[coalesce(a.network, ''), coalesce(a.addr, '')] FOR a IN node_addresses], []),
            'features': coalesce(list_sort(list_distinct([
                {'bit': coalesce(f.feature_bit, 0), 'name': coalesce(f.feature_name, ''),
                 'required': coalesce(f.is_required, false), 'known': coalesce(f.is_known, false)}
                FOR f IN features])), [])} AS said
    FROM node_event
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
      AND (identity_key IN (FROM own UNION SELECT pub_key FROM channel_event WHERE event_type IN (0, 1))
           OR EXISTS (FROM channel_feed c WHERE c.event_type = 0 AND c.open_channel.remote_pubkey = g.identity_key
                                            AND c.received_at <= g.received_at))
), changed_nodes AS (
    FROM heard_nodes
    LEFT JOIN (SELECT pub_key, last(said ORDER BY ts, seq) AS known FROM stored_nodes GROUP BY pub_key) USING (pub_key)
    QUALIFY said IS DISTINCT FROM coalesce(lag(said) OVER (PARTITION BY pub_key ORDER BY ts, seq, pos), known)
)
SELECT seq, pos, ts, pub_key, said.alias AS alias, said.color AS color, [a[2] FOR a IN said.addresses] AS addrs,
       list_sort(list_distinct([f.bit FOR f IN said.features])) AS feature_bits
FROM changed_nodes
