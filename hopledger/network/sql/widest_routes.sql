-- The greatest bottleneck from our nodes, relaxed until nothing changes.
WITH RECURSIVE own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), arcs AS (
    FROM (SELECT node1_pub AS src, node2_pub AS dst, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), reached (pub_key, width_msat) USING KEY (pub_key) AS (
    SELECT pub_key, 9223372036854775807 FROM own
    UNION ALL
    SELECT dst, max(offer)
    FROM (SELECT dst, least(width_msat, capacity * 1000, nullif(p.max_htlc_msat, 0)) AS offer
          FROM reached JOIN arcs ON src = pub_key)
    LEFT JOIN recurring.reached known ON known.pub_key = dst
    WHERE offer > coalesce(known.width_msat, -1) GROUP BY dst
)
SELECT pub_key, width_msat FROM reached WHERE pub_key NOT IN (FROM own)
