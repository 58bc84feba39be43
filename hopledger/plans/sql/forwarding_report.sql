-- The joined per-peer totals of the last seven days, with labels and shares.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
), grouped AS (
    SELECT side, e.pub_key, n.alias,
           (sum(amount) // 1000)::BIGINT AS amount, (sum(fee_msat) // 1000)::BIGINT AS fee, count(*) AS pairs
    FROM uses u
    LEFT JOIN channel_event e ON e.chan_id = u.chan_id
    LEFT JOIN (SELECT DISTINCT pub_key, alias FROM node_event) n ON n.pub_key = e.pub_key
    WHERE u.ts >= (SELECT max(ts) FROM forwards) - INTERVAL 168 HOURS
    GROUP BY ALL
), paired AS (
    SELECT coalesce(i.pub_key, o.pub_key) AS group_id,
       coalesce(nullif(coalesce(i.alias, o.alias), ''), group_id) AS full_name,
       coalesce(i.amount, 0) AS amount_in, coalesce(i.fee, 0) AS fee_in, coalesce(i.pairs, 0) AS count_in,
       coalesce(o.amount, 0) AS amount_out, coalesce(o.fee, 0) AS fee_out, coalesce(o.pairs, 0) AS count_out
    FROM (FROM grouped WHERE side = 'in') i
    FULL JOIN (FROM grouped WHERE side = 'out') o ON i.pub_key = o.pub_key
)
SELECT group_id, if(length(full_name) > 20, left(full_name, 20) || '...', full_name) AS display_name,
       amount_in, fee_in, count_in, amount_out, fee_out, count_out,
       amount_in + amount_out AS amount_total, count_in + count_out AS count_total,
       coalesce(100 * amount_in / nullif(amount_total, 0), 0) AS amount_in_pct,
       coalesce(100 * amount_out / nullif(amount_total, 0), 0) AS amount_out_pct,
       coalesce(100 * fee_in / nullif(fee_in + fee_out, 0), 0) AS fee_in_pct,
       coalesce(100 * fee_out / nullif(fee_in + fee_out, 0), 0) AS fee_out_pct,
       100 * count_in / count_total AS count_in_pct,
       100 * count_out / count_total AS count_out_pct
FROM paired
