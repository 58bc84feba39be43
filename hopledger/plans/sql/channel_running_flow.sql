-- The running balance of each channel over its forwards.
WITH moves AS (
    SELECT chan_id, time_ns, sum(amount) AS amount
    FROM (SELECT incoming_channel_id AS chan_id, time_ns, incoming_amount_msat AS amount FROM forwards
          UNION ALL SELECT outgoing_channel_id, time_ns, -outgoing_amount_msat FROM forwards)
    GROUP BY ALL
), levels AS (
    SELECT *, sum(amount) OVER (PARTITION BY chan_id ORDER BY time_ns) AS balance FROM moves
), peaks AS (
    SELECT *, greatest(0, max(balance) OVER (PARTITION BY chan_id ORDER BY time_ns)) AS peak FROM levels
)
SELECT chan_id, count(*) AS moves, sum(amount)::BIGINT AS net_msat, least(0, min(balance))::BIGINT AS low_msat,
       max(peak)::BIGINT AS high_msat, max(peak - balance)::BIGINT AS max_drain_msat,
       first(time_ns ORDER BY balance, time_ns) FILTER (balance < 0) AS low_time_ns
FROM peaks
GROUP BY chan_id
