-- Current rates per channel, and our rates weighted by how long each stood.
WITH spans AS (
    SELECT *, fee_rate_mill_msat AS rate,
           epoch_us(coalesce(lead(ts) OVER (PARTITION BY chan_id, outbound ORDER BY ts, seq), max(ts) OVER ()))
               - epoch_us(ts) AS weight
    FROM routing_policy
)
SELECT chan_id,
       last(rate ORDER BY ts, seq) FILTER (outbound) AS out_ppm,
       last(rate ORDER BY ts, seq) FILTER (NOT outbound) AS in_ppm,
       min(rate) FILTER (outbound) AS min_out_ppm,
       max(rate) FILTER (outbound) AS max_out_ppm,
       sum(rate::HUGEINT * weight) FILTER (outbound) / nullif(sum(weight) FILTER (outbound), 0) AS mean_out_ppm
FROM spans
GROUP BY chan_id
