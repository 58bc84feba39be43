-- Each direction's totals per channel, peer and alias, counting a forward once per event of its channel.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
)
SELECT side AS direction, u.chan_id, e.pub_key, n.alias, (sum(amount) // 1000)::BIGINT AS amount_sat,
       (sum(fee_msat) // 1000)::BIGINT AS fee_sat, count(*) AS forward_count
FROM uses u
    LEFT JOIN channel_event e ON e.chan_id = u.chan_id
    LEFT JOIN (SELECT DISTINCT pub_key, alias FROM node_event) n ON n.pub_key = e.pub_key
GROUP BY ALL
