-- The least key that each node is connected to, spread along the links until nothing changes.
WITH RECURSIVE own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), nodes AS (
    SELECT pub_key FROM node_snapshot UNION SELECT unnest([node1_pub, node2_pub]) FROM edge_snapshot
), links AS (
    SELECT node1_pub AS src, node2_pub AS dst, capacity FROM edge_snapshot
    UNION ALL SELECT node2_pub, node1_pub, capacity FROM edge_snapshot
), labels (pub_key, component) USING KEY (pub_key) AS (
    SELECT pub_key, pub_key FROM nodes
    UNION ALL
    SELECT dst, min(l.component)
    FROM labels l JOIN links ON src = l.pub_key JOIN recurring.labels known ON known.pub_key = dst
    WHERE l.component < known.component GROUP BY dst
)
SELECT pub_key, component, count(*) OVER w AS component_size, bool_or(pub_key IN (FROM own)) OVER w AS has_own
FROM labels
WINDOW w AS (PARTITION BY component)
