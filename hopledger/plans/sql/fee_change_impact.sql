-- The forwards within a week of each change of our rate.
WITH changes AS (
    SELECT seq, chan_id, ts, fee_rate_mill_msat AS new_ppm,
           lag(fee_rate_mill_msat) OVER (PARTITION BY chan_id, announcing_pub_key ORDER BY ts, seq) AS old_ppm
    FROM routing_policy WHERE outbound QUALIFY old_ppm <> new_ppm
)
SELECT seq, chan_id, c.ts, old_ppm, new_ppm,
       count(*) FILTER (f.ts < c.ts) AS count_before,
       coalesce(sum(outgoing_amount_msat) FILTER (f.ts < c.ts), 0)::BIGINT AS amount_before_msat,
       coalesce(sum(fee_msat) FILTER (f.ts < c.ts), 0)::BIGINT AS fee_before_msat,
       count(*) FILTER (f.ts >= c.ts) AS count_after,
       coalesce(sum(outgoing_amount_msat) FILTER (f.ts >= c.ts), 0)::BIGINT AS amount_after_msat,
       coalesce(sum(fee_msat) FILTER (f.ts >= c.ts), 0)::BIGINT AS fee_after_msat
FROM changes c
LEFT JOIN forwards f ON f.outgoing_channel_id = c.chan_id
    AND f.ts >= c.ts - INTERVAL 168 HOURS AND f.ts < c.ts + INTERVAL 168 HOURS
GROUP BY ALL
