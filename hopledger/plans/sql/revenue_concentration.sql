-- Channels by fees earned, with the running total.
SELECT chan_id, fee_msat, row_number() OVER w AS place, (sum(fee_msat) OVER w)::BIGINT AS cumulative_msat,
       coalesce(cumulative_msat / nullif(sum(fee_msat) OVER (), 0), 0) AS cumulative_share,
       (cumulative_msat - fee_msat)::HUGEINT * 5 < sum(fee_msat) OVER () * 4 AS is_core
FROM (SELECT outgoing_channel_id AS chan_id, sum(fee_msat)::BIGINT AS fee_msat FROM forwards GROUP BY 1)
WINDOW w AS (ORDER BY fee_msat DESC, chan_id)
