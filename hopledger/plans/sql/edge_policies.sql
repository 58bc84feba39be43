-- Each edge once for every end that has announced a policy.
WITH directed AS (
    SELECT channel_id, capacity, node1_pub AS node, node2_pub AS other, node1_policy AS p FROM edge_snapshot
    UNION ALL
    SELECT channel_id, capacity, node2_pub, node1_pub, node2_policy FROM edge_snapshot
)
SELECT channel_id AS chan_id, node AS announcing_pub_key, other AS to_pub_key, capacity,
       coalesce(p.disabled, false) AS disabled, coalesce(p.time_lock_delta, 0) AS time_lock_delta,
       coalesce(p.min_htlc, 0) AS min_htlc, coalesce(p.max_htlc_msat, 0) AS max_htlc_msat,
       coalesce(p.fee_base_msat, 0) AS fee_base_msat, coalesce(p.fee_rate_milli_msat, 0) AS fee_rate_mill_msat,
       node IN (SELECT pub_key FROM node_snapshot WHERE is_own) AS outbound
FROM directed
WHERE p IS NOT NULL
