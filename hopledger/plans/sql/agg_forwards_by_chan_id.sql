-- Totals per channel after joining each forward to every event of its channel and every alias of its peer.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat FROM forwards
), grouped AS (
    SELECT side, u.chan_id, e.pub_key, n.alias,
           (sum(amount) // 1000)::BIGINT AS amount, (sum(fee_msat) // 1000)::BIGINT AS fee, count(*) AS pairs
    FROM uses u
    LEFT JOIN channel_event e ON e.chan_id = u.chan_id
    LEFT JOIN (SELECT DISTINCT pub_key, alias FROM node_event) n ON n.pub_key = e.pub_key
    GROUP BY ALL
)
SELECT coalesce(i.chan_id, o.chan_id) AS chan_id, coalesce(i.alias, o.alias, '') AS alias,
       coalesce(i.amount, 0) AS amount_in, coalesce(i.fee, 0) AS fee_in, coalesce(i.pairs, 0) AS count_in,
       coalesce(o.amount, 0) AS amount_out, coalesce(o.fee, 0) AS fee_out, coalesce(o.pairs, 0) AS count_out,
       coalesce(i.pub_key, o.pub_key) AS pub_key
FROM (FROM grouped WHERE side = 'in') i
FULL JOIN (FROM grouped WHERE side = 'out') o ON i.chan_id = o.chan_id
