-- The nodes that each node reaches and is reached by, from the full transitive closure.
WITH RECURSIVE nodes AS (
    SELECT pub_key FROM node_snapshot UNION SELECT unnest([node1_pub, node2_pub]) FROM edge_snapshot
), arcs AS (
    FROM (SELECT node1_pub AS src, node2_pub AS dst, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), reach (origin, target) AS (
    SELECT pub_key, pub_key FROM nodes
    UNION
    SELECT origin, dst FROM reach JOIN arcs ON src = target
)
SELECT origin AS pub_key, min(target) AS component, count(*) AS component_size
FROM (FROM reach INTERSECT SELECT target, origin FROM reach)
GROUP BY origin
