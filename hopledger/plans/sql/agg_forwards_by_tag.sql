-- Totals over the channels that carry each tag.
WITH uses AS (
    SELECT 'in' AS side, incoming_channel_id AS chan_id, incoming_amount_msat AS amount, fee_msat, ts FROM forwards
    UNION ALL
    SELECT 'out', outgoing_channel_id, outgoing_amount_msat, fee_msat, ts FROM forwards
), tagged AS (
    SELECT DISTINCT tag, chan_id FROM (SELECT unnest(tags) AS tag, chan_id FROM channel_snapshot)
    WHERE tag <> '' AND chan_id <> 0
)
SELECT tag, list_sort(list(DISTINCT chan_id)) AS chan_ids,
       (coalesce(sum(amount) FILTER (side = 'in'), 0) // 1000)::BIGINT AS amount_in,
       (coalesce(sum(fee_msat) FILTER (side = 'in'), 0) // 1000)::BIGINT AS fee_in,
       count(*) FILTER (side = 'in') AS count_in,
       (coalesce(sum(amount) FILTER (side = 'out'), 0) // 1000)::BIGINT AS amount_out,
       (coalesce(sum(fee_msat) FILTER (side = 'out'), 0) // 1000)::BIGINT AS fee_out,
       count(*) FILTER (side = 'out') AS count_out
FROM tagged LEFT JOIN uses USING (chan_id)
GROUP BY tag
