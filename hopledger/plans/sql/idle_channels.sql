-- Open channels without a forward in the 30 days before the newest one.
WITH states AS (
    SELECT *, (SELECT max(ts) FROM forwards) AS present FROM channel_event WHERE event_type IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY chan_point ORDER BY ts DESC, seq DESC) = 1
), last_uses AS (
    SELECT chan_id, max(ts) AS last_forward_ts
    FROM (SELECT unnest([incoming_channel_id, outgoing_channel_id]) AS chan_id, ts FROM forwards) GROUP BY chan_id
), balances AS (
    SELECT DISTINCT channel_point AS chan_point, coalesce(local_balance, 0) AS local_sat
    FROM channel_snapshot WHERE NOT is_closed
)
SELECT chan_point, chan_id, pub_key, last_forward_ts,
       ((epoch_us(present) - epoch_us(coalesce(last_forward_ts, ts))) // 86400000000)::INTEGER AS idle_days, local_sat
FROM states LEFT JOIN last_uses USING (chan_id) LEFT JOIN balances USING (chan_point)
WHERE event_type = 0 AND ts < present - INTERVAL 720 HOURS
  AND (last_forward_ts IS NULL OR last_forward_ts < present - INTERVAL 720 HOURS)
