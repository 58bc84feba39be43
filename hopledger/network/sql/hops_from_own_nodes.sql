-- Breadth-first search from our nodes along the enabled arcs.
WITH RECURSIVE own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), nodes AS (
    SELECT pub_key FROM node_snapshot UNION SELECT unnest([node1_pub, node2_pub]) FROM edge_snapshot
), arcs AS (
    FROM (SELECT node1_pub AS src, node2_pub AS dst, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), reached (pub_key, hops, previous_pub_key) USING KEY (pub_key) AS (
    SELECT pub_key, 0, NULL::VARCHAR FROM own
    UNION ALL
    SELECT dst, min(hops) + 1, min(src) FROM reached JOIN arcs ON src = pub_key
    WHERE dst NOT IN (SELECT pub_key FROM recurring.reached) GROUP BY dst
)
SELECT pub_key, hops, previous_pub_key FROM nodes LEFT JOIN reached USING (pub_key)
