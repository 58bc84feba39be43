-- Our lowest rate to each peer against the enabled offers of other nodes.
WITH own AS (SELECT pub_key FROM node_snapshot WHERE is_own), offers AS (
    SELECT node IN (FROM own) AS is_ours, pub_key, capacity, coalesce(p.fee_rate_milli_msat, 0) AS rate
    FROM (SELECT node1_pub AS node, node2_pub AS pub_key, capacity, node1_policy AS p FROM edge_snapshot
          UNION ALL SELECT node2_pub, node1_pub, capacity, node2_policy FROM edge_snapshot)
    WHERE p IS NOT NULL AND NOT coalesce(p.disabled, false)
), ours AS (
    SELECT pub_key, min(rate) AS our_ppm FROM offers WHERE is_ours AND pub_key NOT IN (FROM own) GROUP BY pub_key
), rivals AS (
    SELECT pub_key, rate,
           2 * sum(capacity) OVER (PARTITION BY pub_key ORDER BY rate) >= sum(capacity) OVER (PARTITION BY pub_key)
               AS holds_half
    FROM offers WHERE NOT is_ours
)
SELECT pub_key, our_ppm, count(rate) AS rival_offers, count(*) FILTER (rate < our_ppm) AS cheaper_offers,
       min(rate) AS min_rival_ppm, min(rate) FILTER (holds_half) AS median_rival_ppm
FROM ours LEFT JOIN rivals USING (pub_key)
GROUP BY ALL
