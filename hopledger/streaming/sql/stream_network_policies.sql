-- The newest policy per channel direction from snapshot and gossip, without closed channels.
WITH directed AS (
    SELECT channel_id, taken_at, chan_point, capacity, node1_pub AS node, node2_pub AS other, node1_policy AS p
    FROM edge_snapshot WHERE node1_policy IS NOT NULL
    UNION ALL
    SELECT channel_id, taken_at, chan_point, capacity, node2_pub, node1_pub, node2_policy
    FROM edge_snapshot WHERE node2_policy IS NOT NULL
), updates AS (
    SELECT seq, received_at AS ts, (generate_subscripts(channel_updates, 1) - 1)::INTEGER AS pos,
           unnest(channel_updates) AS u
    FROM graph_feed
), contenders AS (
    SELECT channel_id AS chan_id, node, other, capacity, p, NULL::TIMESTAMP AS ts, 0 AS seq, 0 AS pos FROM directed
    UNION ALL
    SELECT coalesce(u.chan_id, 0), coalesce(u.advertising_node, ''), coalesce(u.connecting_node, ''),
           coalesce(u.capacity, 0), u.routing_policy, ts, seq, pos
    FROM updates WHERE u.routing_policy IS NOT NULL
)
SELECT chan_id, node AS announcing_pub_key, other AS to_pub_key, capacity, coalesce(p.last_update, 0) AS last_update,
    unnest({'disabled': coalesce(p.disabled, false), 'time_lock_delta': coalesce(p.time_lock_delta, 0),
            'min_htlc': coalesce(p.min_htlc, 0), 'max_htlc_msat': coalesce(p.max_htlc_msat, 0),
            'fee_base_msat': coalesce(p.fee_base_msat, 0), 'fee_rate_mill_msat': coalesce(p.fee_rate_milli_msat, 0)})
FROM contenders
WHERE chan_id NOT IN (SELECT coalesce(c.chan_id, 0) FROM (SELECT unnest(closed_chans) AS c FROM graph_feed))
QUALIFY row_number() OVER (PARTITION BY chan_id, node
                           ORDER BY last_update DESC, ts DESC NULLS LAST, seq DESC, pos DESC) = 1
