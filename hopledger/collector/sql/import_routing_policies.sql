-- The listed policies of our open channels that differ from the history at the time of the snapshot.
WITH own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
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
SELECT chan_id, announcing_pub_key, ts, point AS chan_point, announcing_pub_key IN (FROM own) AS outbound, unnest(six)
FROM new_policies
