-- Totals per channel with every forward counted once per side.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
), peers AS (
    SELECT chan_id, last(pub_key ORDER BY ts, seq) AS pub_key
    FROM channel_event WHERE event_type IN (0, 1) AND chan_id <> 0 GROUP BY chan_id
), aliases AS (
    SELECT pub_key, last(alias ORDER BY ts, seq) AS alias FROM node_event GROUP BY pub_key
)
SELECT chan_id, pub_key, coalesce(alias, '') AS alias,
       (coalesce(sum(amount) FILTER (side = 'in'), 0) // 1000)::BIGINT AS amount_in,
       (coalesce(sum(fee_msat) FILTER (side = 'in'), 0) // 1000)::BIGINT AS fee_in,
       count(*) FILTER (side = 'in') AS count_in,
       (coalesce(sum(amount) FILTER (side = 'out'), 0) // 1000)::BIGINT AS amount_out,
       (coalesce(sum(fee_msat) FILTER (side = 'out'), 0) // 1000)::BIGINT AS fee_out,
       count(*) FILTER (side = 'out') AS count_out
FROM uses LEFT JOIN peers USING (chan_id) LEFT JOIN aliases USING (pub_key)
GROUP BY ALL
