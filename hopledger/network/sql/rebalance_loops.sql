-- The cheapest pair of usable arcs from a full peer to each drained one and on to us.
WITH own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), arcs AS (
    FROM (SELECT node1_pub AS src, node2_pub AS dst, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), priced AS (
    SELECT src, dst, coalesce(p.fee_base_msat, 0) + 100 * coalesce(p.fee_rate_milli_msat, 0) AS fee
    FROM arcs
    WHERE 100000000 BETWEEN coalesce(p.min_htlc, 0) AND least(capacity * 1000, nullif(p.max_htlc_msat, 0))
), peers AS (
    SELECT remote_pubkey AS pub_key, sum(coalesce(local_balance, 0)) AS balance, sum(capacity) AS room
    FROM (SELECT DISTINCT * FROM channel_snapshot WHERE NOT is_closed AND remote_pubkey NOT IN (FROM own)) GROUP BY 1
)
SELECT a.dst AS pub_key, a.src AS source_pub_key, a.fee + b.fee AS fee_msat
FROM priced a JOIN priced b ON b.src = a.dst
WHERE a.src IN (SELECT pub_key FROM peers WHERE 10 * balance > 7 * room)
  AND a.dst IN (SELECT pub_key FROM peers WHERE 10 * balance < 3 * room)
  AND b.dst IN (FROM own)
QUALIFY row_number() OVER (PARTITION BY a.dst ORDER BY fee_msat, a.src) = 1
