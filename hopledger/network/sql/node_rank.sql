-- Twenty steps of PageRank, where a node without outgoing capacity passes its score to all nodes.
WITH RECURSIVE nodes AS (
    SELECT pub_key FROM node_snapshot UNION SELECT unnest([node1_pub, node2_pub]) FROM edge_snapshot
), arcs AS (
    FROM (SELECT node1_pub AS src, node2_pub AS dst, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), shares AS (
    SELECT src, dst, capacity / sum(capacity) OVER (PARTITION BY src) AS share FROM arcs WHERE capacity > 0
), n AS (
    SELECT count(*) FROM nodes
), ranks (step, pub_key, score) AS (
    SELECT 0, pub_key, 1 / (FROM n) FROM nodes
    UNION ALL
    SELECT step + 1, pub_key, (0.15 + 0.85 * coalesce(stranded, 0)) / (FROM n) + 0.85 * coalesce(received, 0)
    FROM (SELECT *, sum(score) FILTER (pub_key NOT IN (SELECT src FROM shares)) OVER () AS stranded FROM ranks)
    LEFT JOIN (SELECT dst AS pub_key, sum(score * share) AS received
               FROM ranks JOIN shares ON src = ranks.pub_key GROUP BY dst) USING (pub_key)
    WHERE step < 20
)
SELECT pub_key, score FROM ranks WHERE step = 20
