-- The joined per-channel totals of the open list from February through May 2024, in the response layout.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
), grouped AS (
    SELECT side, u.chan_id, e.pub_key, n.alias,
           (sum(amount) // 1000)::BIGINT AS amount, (sum(fee_msat) // 1000)::BIGINT AS fee, count(*) AS pairs
    FROM uses u
    LEFT JOIN channel_event e ON e.chan_id = u.chan_id
    LEFT JOIN (SELECT DISTINCT pub_key, alias FROM node_event) n ON n.pub_key = e.pub_key
    WHERE u.ts BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-06-01'
      AND u.chan_id IN (SELECT chan_id FROM channel_snapshot WHERE NOT is_closed)
    GROUP BY ALL
)
SELECT 1706745600::BIGINT AS from_ts, 1717200000::BIGINT AS to_ts, 0 AS group_type,
       coalesce(i.chan_id, o.chan_id)::VARCHAR AS group_id, coalesce(i.alias, o.alias, '') AS group_name,
       [{'chan_id': coalesce(i.chan_id, o.chan_id), 'alias': group_name,
         'pub_key': coalesce(i.pub_key, o.pub_key), 'tags': []::VARCHAR[]}] AS channels,
       coalesce(i.amount, 0) AS amount_in, coalesce(i.fee, 0) AS fee_in, coalesce(i.pairs, 0) AS count_in,
       coalesce(o.amount, 0) AS amount_out, coalesce(o.fee, 0) AS fee_out, coalesce(o.pairs, 0) AS count_out
FROM (FROM grouped WHERE side = 'in') i
FULL JOIN (FROM grouped WHERE side = 'out') o ON i.chan_id = o.chan_id
