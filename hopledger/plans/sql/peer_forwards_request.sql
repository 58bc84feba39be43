-- The joined per-peer totals of the peers on the open list, in the response layout.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
), grouped AS (
    SELECT side, e.pub_key, n.alias, list_sort(list(DISTINCT u.chan_id)) AS chan_ids,
           (sum(amount) // 1000)::BIGINT AS amount, (sum(fee_msat) // 1000)::BIGINT AS fee, count(*) AS pairs
    FROM uses u
    LEFT JOIN channel_event e ON e.chan_id = u.chan_id
    LEFT JOIN (SELECT DISTINCT pub_key, alias FROM node_event) n ON n.pub_key = e.pub_key
    WHERE e.pub_key IN (SELECT remote_pubkey FROM channel_snapshot WHERE NOT is_closed)
    GROUP BY ALL
), paired AS (
    SELECT coalesce(i.pub_key, o.pub_key) AS group_id, coalesce(i.alias, o.alias, '') AS group_name,
       coalesce(i.chan_ids, o.chan_ids) AS chan_ids,
       coalesce(i.amount, 0) AS amount_in, coalesce(i.fee, 0) AS fee_in, coalesce(i.pairs, 0) AS count_in,
       coalesce(o.amount, 0) AS amount_out, coalesce(o.fee, 0) AS fee_out, coalesce(o.pairs, 0) AS count_out
    FROM (FROM grouped WHERE side = 'in') i
    FULL JOIN (FROM grouped WHERE side = 'out') o ON i.pub_key = o.pub_key
)
SELECT 0::BIGINT AS from_ts, 0::BIGINT AS to_ts, 1 AS group_type, group_id, group_name,
       [{'chan_id': id, 'alias': group_name, 'pub_key': group_id, 'tags': []::VARCHAR[]} FOR id IN chan_ids]
           AS channels,
       amount_in, fee_in, count_in, amount_out, fee_out, count_out
FROM paired
