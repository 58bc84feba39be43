-- The totals of every tag in the response layout, with its channels in pages of 100.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
), tagged AS (
    SELECT DISTINCT tag, chan_id FROM (SELECT unnest(tags) AS tag, chan_id FROM channel_snapshot)
    WHERE tag <> '' AND chan_id <> 0
), peers AS (
    SELECT chan_id, last(pub_key ORDER BY ts, seq) AS pub_key
    FROM channel_event WHERE event_type IN (0, 1) AND chan_id <> 0 GROUP BY chan_id
), aliases AS (
    SELECT pub_key, last(alias ORDER BY ts, seq) AS alias FROM node_event GROUP BY pub_key
), members AS (
    SELECT tag, page,
           list({'chan_id': chan_id, 'alias': coalesce(alias, ''), 'pub_key': pub_key, 'tags': tags}
                ORDER BY chan_id) AS channels
    FROM (SELECT *, (row_number() OVER (PARTITION BY tag ORDER BY chan_id) - 1) // 100 AS page FROM tagged)
    JOIN (SELECT chan_id, list(tag ORDER BY tag) AS tags FROM tagged GROUP BY chan_id) USING (chan_id)
    LEFT JOIN peers USING (chan_id) LEFT JOIN aliases USING (pub_key)
    GROUP BY tag, page
), totals AS (
    SELECT tag,
       (coalesce(sum(amount) FILTER (side = 'in'), 0) // 1000)::BIGINT AS amount_in,
       (coalesce(sum(fee_msat) FILTER (side = 'in'), 0) // 1000)::BIGINT AS fee_in,
       count(*) FILTER (side = 'in') AS count_in,
       (coalesce(sum(amount) FILTER (side = 'out'), 0) // 1000)::BIGINT AS amount_out,
       (coalesce(sum(fee_msat) FILTER (side = 'out'), 0) // 1000)::BIGINT AS fee_out,
       count(*) FILTER (side = 'out') AS count_out
    FROM tagged LEFT JOIN uses USING (chan_id) GROUP BY tag
)
SELECT 0::BIGINT AS from_ts, 0::BIGINT AS to_ts, 2 AS group_type, tag AS group_id, tag AS group_name, channels,
       amount_in, fee_in, count_in, amount_out, fee_out, count_out, page
FROM members JOIN totals USING (tag)
