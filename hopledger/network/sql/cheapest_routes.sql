-- The least pair of fee and hops from our nodes, relaxed until nothing changes.
WITH RECURSIVE own AS (
    SELECT pub_key FROM node_snapshot WHERE is_own
), arcs AS (
    FROM (SELECT node1_pub AS src, node2_pub AS dst, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), priced AS (
    SELECT src, dst, coalesce(p.fee_base_msat, 0) + 100 * coalesce(p.fee_rate_milli_msat, 0) AS fee
    FROM arcs
    WHERE 100000000 BETWEEN coalesce(p.min_htlc, 0) AND least(capacity * 1000, nullif(p.max_htlc_msat, 0))
), reached (pub_key, best) USING KEY (pub_key) AS (
    SELECT pub_key, [0, 0]::BIGINT[] FROM own
    UNION ALL
    SELECT dst, min(offer)
    FROM (SELECT dst, [best[1] + if(src IN (FROM own), 0, fee), best[2] + 1] AS offer
          FROM reached JOIN priced ON src = pub_key)
    LEFT JOIN recurring.reached known ON known.pub_key = dst
    WHERE known.best IS NULL OR offer < known.best GROUP BY dst
)
SELECT pub_key, best[1] AS fee_msat, best[2]::INTEGER AS hops FROM reached WHERE pub_key NOT IN (FROM own)
