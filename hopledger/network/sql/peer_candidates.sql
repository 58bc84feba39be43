-- The nodes beyond our neighbours, ranked by how many of themselves and their neighbours are not near us.
WITH own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), links AS (
    SELECT node1_pub AS src, node2_pub AS dst, capacity FROM edge_snapshot
    UNION ALL SELECT node2_pub, node1_pub, capacity FROM edge_snapshot
), adjacent AS (
    FROM own UNION SELECT dst FROM links WHERE src IN (FROM own)
), near AS (
    FROM adjacent UNION SELECT dst FROM links WHERE src IN (FROM adjacent)
), candidates AS (
    SELECT src AS pub_key, count(DISTINCT dst) AS neighbours, sum(capacity)::BIGINT AS capacity_sat,
           count(DISTINCT dst) FILTER (dst NOT IN (FROM near)) + count(DISTINCT src) FILTER (src NOT IN (FROM near))
               AS new_nodes
    FROM links WHERE src NOT IN (FROM adjacent) GROUP BY src
)
SELECT pub_key, (row_number() OVER (ORDER BY new_nodes DESC, capacity_sat DESC, pub_key))::INTEGER AS place,
       new_nodes, neighbours, capacity_sat
FROM candidates
QUALIFY place <= 100
